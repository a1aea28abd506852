"""Text helpers shared by the jobs."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def fold(c: Column | str) -> Column:
    """Comparison form of unique text: lower case, trailing blanks removed.

    Leading blanks and accents still count, as in a case-insensitive,
    pad-space collation.
    """
    c = F.col(c) if isinstance(c, str) else c
    return F.rtrim(F.lower(c))


def strip_ws(c: Column | str) -> Column:
    """Remove leading and trailing white space (blanks, tabs, newlines)."""
    c = F.col(c) if isinstance(c, str) else c
    return F.regexp_replace(c, r"^\s+|\s+$", "")


def blank_to_null(c: Column | str) -> Column:
    """Null when the value is null or the empty string."""
    c = F.col(c) if isinstance(c, str) else c
    return F.when(c != "", c)


def blank_to(c: Column | str, default: str) -> Column:
    """The given default when the value is null or the empty string."""
    c = F.col(c) if isinstance(c, str) else c
    return F.coalesce(blank_to_null(c), F.lit(default))


def is_blank(c: Column | str) -> Column:
    """True when the value is null or the empty string."""
    c = F.col(c) if isinstance(c, str) else c
    return c.isNull() | (c == "")
