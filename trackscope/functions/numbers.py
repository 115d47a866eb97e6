"""Strict parsing of numbers written as text.

The raw export writes numbers in many ways.  Only plain forms are accepted, so that a
value is never silently re-interpreted: integers are an optional sign and decimal digits,
decimals may carry a fraction and an exponent, and ``NaN`` (any case) is a float.  A
decimal comma, ``7.0`` for an integer, ``True``/``False`` or empty text give null.
Surrounding white space is ignored.  Everything is a native expression; nothing leaves
the JVM.

Nearly all texts are plain already.  The others are left to a lambda, whose presence makes Spark
generate many short functions for a row: one function for all columns is too long for Java to compile.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

INTEGER_TEXT = r"^[+-]?[0-9]+$"
DECIMAL_TEXT = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$"
_SURROUNDING_SPACE = r"^\s+|\s+$"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def trimmed(text) -> Column:
    """Text without surrounding white space."""
    return F.regexp_replace(_col(text), _SURROUNDING_SPACE, "")


def _rarely(text: Column, convert) -> Column:
    """``convert`` applied to text without its surrounding white space."""
    return F.get(F.transform(F.array(trimmed(text)), convert), F.lit(0))


def parse_integer(text, type_name: str = "bigint") -> Column:
    """Integer value of text, or null when it is not a plain in-range integer."""
    x = _col(text)

    def plain(t: Column) -> Column:
        return F.when(t.rlike(INTEGER_TEXT), t.try_cast(type_name))

    return plain(x).otherwise(_rarely(x, plain)).cast(type_name)


def parse_decimal(text) -> Column:
    """Double value of text; ``NaN`` in any case gives NaN; anything else not a decimal gives null."""
    x = _col(text)

    def plain(t: Column) -> Column:
        return F.when(t.rlike(DECIMAL_TEXT), t.try_cast("double"))

    return plain(x).otherwise(_rarely(x, lambda t: plain(t).when(F.lower(t) == "nan", F.lit(float("nan"))))).cast("double")


def nan_to_null(c) -> Column:
    """Null for NaN, so that averages and counts skip it like a missing value."""
    x = _col(c)
    return F.when(~F.isnan(x), x)


def is_missing(c, floating: bool) -> Column:
    """True when a value is null, or NaN for floating columns."""
    x = _col(c)
    return (x.isNull() | F.isnan(x)) if floating else x.isNull()
