"""Strict parsing of text fields into numbers.

A field is trimmed of surrounding white space. An integer is an optional sign followed by decimal
digits only. A decimal is an optional sign, digits with an optional fraction (or a bare fraction),
and an optional exponent; the value must be finite, so ``NaN``, ``Infinity`` and overflowing
exponents are rejected. Anything else parses to null, so callers can quarantine the row.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Grammar of accepted fields (after trimming).
INTEGER_PATTERN = r"^[+-]?[0-9]+$"
DECIMAL_PATTERN = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$"
# White space removed around a field: space, tab, line feed, vertical tab, form feed, return.
WHITE_SPACE = " \t\n\u000b\f\r"


def _col(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def trimmed(col: Column | str) -> Column:
    """The field without leading or trailing white space (spaces, tabs, line breaks)."""
    return F.btrim(_col(col), F.lit(WHITE_SPACE))


def strict_integer(col: Column | str, is_trimmed: bool = False) -> Column:
    """A bigint when the trimmed field is a signed run of decimal digits that fits, else null."""
    t = _col(col) if is_trimmed else trimmed(col)
    return F.when(t.rlike(INTEGER_PATTERN), t.try_cast("bigint"))


def strict_decimal(col: Column | str, is_trimmed: bool = False) -> Column:
    """A finite double when the trimmed field is a plain or exponent decimal, else null."""
    t = _col(col) if is_trimmed else trimmed(col)
    d = t.try_cast("double")
    return F.when(t.rlike(DECIMAL_PATTERN) & ~F.isnan(d) & (F.abs(d) != F.lit(float("inf"))), d)
