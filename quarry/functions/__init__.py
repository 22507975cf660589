"""Column expressions shared by the jobs. All are built-in Spark functions,
so they stay inside whole-stage code generation."""

from quarry.functions.parsing import (
    decimal_number, season_of, strip_trailing_cr, tenths_f_to_celsius,
    trim_ws, whole_number,
)
from quarry.functions.text import (
    delete_chars, keyed_ref, keyed_text, squeeze_spaces, strip_chars, tokens,
)
from quarry.functions.catalog import (
    effective_length, is_binary, is_character, is_numeric, is_primary_key,
    is_temporal, size_text_to_mb, type_family,
)

__all__ = [
    "decimal_number", "season_of", "strip_trailing_cr", "tenths_f_to_celsius",
    "trim_ws", "whole_number", "delete_chars", "keyed_ref", "keyed_text",
    "squeeze_spaces", "strip_chars", "tokens", "effective_length", "is_binary",
    "is_character", "is_numeric", "is_primary_key", "is_temporal",
    "size_text_to_mb", "type_family",
]
