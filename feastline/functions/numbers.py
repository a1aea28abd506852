"""Lenient number parsing for request fields.

Clients send numbers as JSON numbers, strings, padded strings or with trailing
junk. The service reads the leading number, the way a JavaScript parseInt or
parseFloat does, so '25x' is 25 and 'P2,000' is not a number.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from feastline.schema import MONEY

_LEADING_INT = r"^\s*([+-]?\d+)"
_LEADING_DECIMAL = r"^\s*([+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?)"


def leading_int(text: Column) -> Column:
    """The leading integer after leading blanks, as int; null when none or too large."""
    digits = F.regexp_extract(text, _LEADING_INT, 1)
    return F.when(digits != "", digits).try_cast("int")


def leading_long(text: Column) -> Column:
    """The leading integer after leading blanks, as bigint; null when none."""
    digits = F.regexp_extract(text, _LEADING_INT, 1)
    return F.when(digits != "", digits).try_cast("bigint")


def leading_number(text: Column) -> Column:
    """The leading decimal number after leading blanks, as its own text; null when none."""
    num = F.regexp_extract(text, _LEADING_DECIMAL, 1)
    return F.when(num != "", num)


def above_zero(number: Column) -> Column:
    """Whether a number given as text is above 0, however small or large; null for null."""
    return number.rlike(r"^\s*\+?[0.]*[1-9]")


def to_money(number: Column) -> Column:
    """A number given as text, rounded half up to cents once; null when it does not fit decimal(10,2)."""
    return number.try_cast("decimal(38,2)").try_cast(MONEY)


def to_whole(number: Column) -> Column:
    """A number given as text, rounded half up to an integer; null when it does not fit."""
    return number.try_cast("decimal(38,0)").try_cast("int")
