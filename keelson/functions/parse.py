"""Strict text-to-type conversions as JVM-side column expressions.

Spark's own casts accept more than a warehouse load should (fractions for
integers, any white space, some date shapes), and ANSI casts raise on the
first bad value.  These parsers accept exactly one documented shape per
type and give NULL for anything else, so callers can keep, quarantine or
reject the failures.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Largest finite 32-bit float; larger magnitudes do not fit a FLOAT column.
FLOAT_MAX = 3.4028234663852886e38

_INTEGER = r"^[+-]?[0-9]+$"
_DECIMAL = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$"
_DATE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}(T([01][0-9]|2[0-3]):[0-5][0-9](:[0-5][0-9](\.[0-9]{1,9})?)?)?$"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_blanks(c: str | Column) -> Column:
    """Remove surrounding white space (spaces, tabs, line breaks)."""
    return F.regexp_replace(_col(c), r"^\s+|\s+$", "")


def parse_integer(c: str | Column, to: T.DataType = T.LongType()) -> Column:
    """An optional sign and digits, inside the range of ``to``; else NULL."""
    s = strip_blanks(c)
    return F.when(s.rlike(_INTEGER), s.try_cast(to)).otherwise(F.lit(None).cast(to))


def parse_float(c: str | Column, to: T.DataType = T.FloatType()) -> Column:
    """A decimal or exponent number, or ``NaN``; out of range of ``to`` is NULL."""
    s = strip_blanks(c)
    d = s.try_cast("double")
    limit = FLOAT_MAX if isinstance(to, T.FloatType) else float("inf")
    ok_number = s.rlike(_DECIMAL) & (F.abs(d) <= F.lit(limit))
    return (
        F.when(s == "NaN", F.lit(float("nan")).cast(to))
        .when(ok_number, d.cast(to))
        .otherwise(F.lit(None).cast(to))
    )


def parse_date(c: str | Column) -> Column:
    """A valid ``yyyy-mm-dd`` date, optionally followed by ``T`` and a time."""
    s = strip_blanks(c)
    day = F.try_to_date(F.substring(s, 1, 10), "yyyy-MM-dd")
    return F.when(s.rlike(_DATE), day).otherwise(F.lit(None).cast("date"))


def parse_to(c: str | Column, to: T.DataType) -> Column:
    """Convert a text column to ``to`` with the strict rules above.

    Text targets are returned as they are; other targets without a strict
    rule fall back to ``try_cast`` of the trimmed text.
    """
    if isinstance(to, (T.StringType, T.VarcharType, T.CharType)):
        return _col(c)
    if isinstance(to, (T.ByteType, T.ShortType, T.IntegerType, T.LongType)):
        return parse_integer(c, to)
    if isinstance(to, (T.FloatType, T.DoubleType)):
        return parse_float(c, to)
    if isinstance(to, T.DateType):
        return parse_date(c)
    return strip_blanks(c).try_cast(to)
