"""Numeric text parsing, unit conversion and rounding."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from skyledger.functions.text import strip_outer

# Plain decimal numbers, optionally signed, with an optional exponent.
_DECIMAL = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$"


def parse_decimal(col: Column) -> Column:
    """Numeric text to a double after trimming outer white space; anything else is null.

    Markers such as ``M`` (missing), ``T`` (trace), ``NaN`` and empty text are null,
    so a NaN can never reach a comparison or an aggregate.
    """
    text = strip_outer(col)
    return F.when(text.rlike(_DECIMAL), text.try_cast("double"))


def fahrenheit_to_celsius(col: Column) -> Column:
    """(F - 32) * 5 / 9 in double arithmetic, in that order."""
    return (col.cast("double") - F.lit(32.0)) * F.lit(5.0) / F.lit(9.0)


def inches_to_mm(col: Column) -> Column:
    return col.cast("double") * F.lit(25.4)


def round1(col: Column) -> Column:
    """One decimal, halves to even: rint(x * 10) / 10; negative zero becomes 0.0."""
    return F.rint(col * F.lit(10.0)) / F.lit(10.0) + F.lit(0.0)
