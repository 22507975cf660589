"""Parsing raw string fields into typed values."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# White space as the jobs understand it: space, tab, LF, CR, FF, VT.
WHITE_SPACE = " \t\n\r\f\u000b"

# A character that cannot occur in a (blank-padded) whole or decimal number.
_NOT_WHOLE = r"[^0-9+\- \t\n\r\f\x0B]"
_NOT_DECIMAL = r"[^0-9.+\- \t\n\r\f\x0B]"

# Season labels by month: spring 3-5, summer 6-8, autumn 9-11, winter 12, 1, 2.
SEASONS = {"spring": (3, 4, 5), "summer": (6, 7, 8), "autumn": (9, 10, 11), "winter": (12, 1, 2)}


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def trim_ws(c) -> Column:
    """Remove white space (not only blanks) from both ends."""
    return F.btrim(_col(c), F.lit(WHITE_SPACE))


def whole_number(c, type_name: str = "int") -> Column:
    """The trimmed value as an integer when it is a whole decimal number
    ('07' is 7), otherwise null ('7.5', '', 'M', a header word, overflow).

    A safe cast already trims and accepts exactly an optional sign and
    digits; the character guard keeps control characters other than white
    space from being trimmed as well."""
    c = _col(c)
    return F.when(~c.rlike(_NOT_WHOLE), c.try_cast(type_name))


def decimal_number(c) -> Column:
    """The trimmed value as a double when it is a decimal number
    ('715.0', ' 715', '.5'), otherwise null ('M', '-', '', '1e5', 'NaN').

    The guard admits only digits, sign, point and white space, so the safe
    cast cannot take exponents, 'NaN', 'Infinity' or type suffixes."""
    c = _col(c)
    return F.when(~c.rlike(_NOT_DECIMAL), c.try_cast("double"))


def tenths_f_to_celsius(c) -> Column:
    """Tenths of a degree Fahrenheit to degrees Celsius, in this order of
    double operations: ((x / 10) - 32) * 5 / 9."""
    return ((_col(c).cast("double") / 10) - 32) * 5 / 9


def season_of(month, labels: dict | None = None) -> Column:
    """Season label of a month number; null for anything else."""
    labels = labels or SEASONS
    expr = None
    for label, months in labels.items():
        cond = _col(month).isin(*months)
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    return expr


def strip_trailing_cr(c) -> Column:
    """Drop one carriage return at the very end of a line, if present."""
    return F.regexp_replace(_col(c), r"\r\z", "")
