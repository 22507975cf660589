"""Classifying catalog values: type families, effective lengths, key kinds,
and the text sizes of a space report."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from quarry.functions.parsing import whole_number

# Type names by family, compared upper-cased. Character types are those whose
# name contains CHAR; temporal ones also include every name starting with TIMESTAMP.
NUMERIC_TYPES = ("NUMBER", "NUMERIC", "DECIMAL", "DOUBLE", "FLOAT", "INT", "INTEGER",
                 "BIGINT", "SMALLINT", "TINYINT")
TEMPORAL_TYPES = ("DATE", "DATETIME")
BINARY_TYPES = ("BLOB", "VARBINARY", "BINARY", "IMAGE")
LONG_TEXT_TYPES = ("TEXT", "CLOB", "STRING")
# Types whose effective length is counted in bytes rather than characters.
NATIONAL_CHAR_TYPES = ("nvarchar", "nchar")
# Constraint types that mark a primary key, in the two catalog dialects.
PRIMARY_KEY_TYPES = ("P", "PRIMARY KEY")


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_character(data_type) -> Column:
    return F.upper(_col(data_type)).contains("CHAR")


def is_numeric(data_type) -> Column:
    u = F.upper(_col(data_type))
    return ~u.contains("CHAR") & u.isin(*NUMERIC_TYPES)


def is_temporal(data_type) -> Column:
    u = F.upper(_col(data_type))
    return u.isin(*TEMPORAL_TYPES) | u.startswith("TIMESTAMP")


def is_binary(data_type) -> Column:
    u = F.upper(_col(data_type))
    return ~u.contains("CHAR") & u.isin(*BINARY_TYPES)


def type_family(data_type, rules: dict | None = None) -> Column:
    """character, numeric, temporal, binary, long_text or other (null types too).

    ``rules`` replaces the type lists of any family, for a catalog of one
    dialect only: e.g. ``{"numeric": ("NUMBER",), "temporal": ("DATE",)}``.
    Names are compared upper-cased; character types are those containing
    CHAR and temporal ones also include names starting with TIMESTAMP."""
    rules = rules or {}
    u = F.upper(_col(data_type))

    def listed(family: str, default: tuple) -> Column:
        return u.isin(*[t.upper() for t in rules.get(family, default)])

    return (
        F.when(u.contains("CHAR"), "character")
        .when(listed("numeric", NUMERIC_TYPES), "numeric")
        .when(listed("temporal", TEMPORAL_TYPES) | u.startswith("TIMESTAMP"), "temporal")
        .when(listed("binary", BINARY_TYPES), "binary")
        .when(listed("long_text", LONG_TEXT_TYPES), "long_text")
        .otherwise("other")
    )


def effective_length(data_type, char_length, octet_length) -> Column:
    """Bytes for national character types, else characters (0 when unknown)."""
    return F.when(F.lower(_col(data_type)).isin(*NATIONAL_CHAR_TYPES), _col(octet_length)) \
        .otherwise(F.coalesce(_col(char_length), F.lit(0).cast("bigint"))).cast("bigint")


def is_primary_key(constraint_type) -> Column:
    return F.upper(_col(constraint_type)).isin(*PRIMARY_KEY_TYPES)


def size_text_to_mb(c) -> Column:
    """'16 KB' style text: drop the last three characters (the unit), read the
    rest as whole kilobytes and convert to megabytes; null when unreadable."""
    c = _col(c)
    body = F.substring(c, F.lit(1), F.length(c) - 3)
    return whole_number(body, "bigint") / F.lit(1024.0)
