"""Strict number parsing for text fields.

Spark's string casts are lenient in places (``'NaN'``, ``'Infinity'``, blanks)
and ANSI mode turns a bad cast into an error.  These helpers accept exactly the
plain decimal and integer spellings and give null for anything else, using
only built-in expressions.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A plain decimal number: optional sign, digits with an optional fraction (or
# a fraction alone), optional exponent.  NaN and Infinity are not numbers here.
DECIMAL_PATTERN = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\z"

# A base-10 integer; whether it fits 64 bits is decided by the cast.
INTEGER_PATTERN = r"^[+-]?[0-9]+\z"


def parse_decimal(c: Column) -> Column:
    """The text as a double when it is a plain decimal number, else null."""
    return F.when(c.rlike(DECIMAL_PATTERN), c.try_cast("double"))


def parse_long(c: Column) -> Column:
    """The text as a bigint when it is a base-10 integer fitting 64 bits, else null."""
    return F.when(c.rlike(INTEGER_PATTERN), c.try_cast("bigint"))


def parse_decimal_or_nan(c: Column) -> Column:
    """Like :func:`parse_decimal`, but the text ``NaN`` reads as NaN."""
    return F.when(c == "NaN", F.lit(float("nan"))).otherwise(parse_decimal(c))
