"""Strict number parsing and null-safe arithmetic."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

#: An optionally signed run of decimal digits, nothing else (no spaces, no fraction).
DECIMAL_INTEGER = r"^[+-]?[0-9]+\z"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strict_int(text) -> Column:
    """Text to INT when it is an optionally signed decimal that fits 32 bits, else null."""
    c = _col(text)
    return F.when(c.rlike(DECIMAL_INTEGER), c.try_cast("int"))


def strict_long(text) -> Column:
    """Text to BIGINT when it is an optionally signed decimal that fits 64 bits, else null."""
    c = _col(text)
    return F.when(c.rlike(DECIMAL_INTEGER), c.try_cast("bigint"))


def null_safe_add(a, b) -> Column:
    """``a + b`` where a null side counts as 0 (two nulls give 0)."""
    return F.coalesce(_col(a), F.lit(0)) + F.coalesce(_col(b), F.lit(0))
