"""Text helpers: Java-style splitting and the text form of numbers."""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F


def split_dropping_trailing(col: Column | str, delimiter: str) -> Column:
    """Split on every occurrence of a one-character delimiter, then drop empty trailing fields.

    This is the classic ``String.split`` behaviour the readings formats were written for:
    ``"a  b  "`` on a space gives ``["a", "", "b"]``, ``" a"`` gives ``["", "a"]``, an empty
    string gives one empty field and a string made only of delimiters gives no fields at all.
    Spark's ``split`` keeps trailing empty fields, so they are stripped first.
    """
    if len(delimiter) != 1:
        raise ValueError("delimiter must be a single character")
    c = F.col(col) if isinstance(col, str) else col
    pattern = re.escape(delimiter)
    if delimiter == " ":
        stripped = F.rtrim(c)  # rtrim removes U+0020 only, exactly the delimiter
    else:
        stripped = F.regexp_replace(c, pattern + r"+\z", "")
    return (
        F.when(c == "", F.array(F.lit("")))
        .when(stripped == "", F.array().cast("array<string>"))
        .otherwise(F.split(stripped, pattern, -1))
    )


def number_text(col: Column | str) -> Column:
    """Render a number as text the way the sinks expect.

    Integers print in plain decimal. Doubles print in the shortest form that reads back to the
    same value with at least one fractional digit (``30.0``, ``-3.2``), switching to ``E``
    notation below 0.001 and from 1E7 (``1.0E7``); NaN prints as ``NaN`` and null stays null.
    Spark's cast to string already produces exactly this, so no Python runs per row.
    """
    c = F.col(col) if isinstance(col, str) else col
    return c.cast("string")
