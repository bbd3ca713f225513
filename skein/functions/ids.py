"""Identifier parsing shared by joins, dedup and quarantine rules."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# An identifier written as text is an integer when, after trimming white
# space, it is an optional sign followed by decimal digits.
DECIMAL_INTEGER_PATTERN = r"^[+-]?[0-9]+$"


def strip_ws(c: Column) -> Column:
    """Trim leading and trailing white space (spaces, tabs, newlines)."""
    return F.regexp_replace(c, r"^\s+|\s+$", "")


def decimal_long(c: Column) -> Column:
    """Text id to a 64-bit integer: '007' gives 7, ' 42 ' gives 42.

    Anything else ('7.5', 'acct-7', out-of-range digits, null) gives null, so
    joins on the result simply do not match such ids instead of failing.
    """
    t = strip_ws(c)
    return F.when(t.rlike(DECIMAL_INTEGER_PATTERN), t.try_cast("bigint"))


def is_decimal_long(c: Column) -> Column:
    """True when ``decimal_long`` gives a value, false otherwise (null-safe)."""
    return F.coalesce(decimal_long(c).isNotNull(), F.lit(False))
