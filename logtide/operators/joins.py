"""Joins with a side whose size is checked before it is broadcast."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Largest number of rows a side may have to be shipped to every executor.
DEFAULT_BROADCAST_ROWS = 1_000_000


def broadcast_if_small(side: DataFrame, max_rows: int = DEFAULT_BROADCAST_ROWS) -> DataFrame:
    """Hint ``side`` for broadcast only when it has at most ``max_rows`` rows.

    The check reads at most ``max_rows + 1`` rows.  A larger side is returned
    unhinted, so the join shuffles both sides by key (and adaptive execution
    may still pick a broadcast from runtime sizes).
    """
    if side.limit(max_rows + 1).count() <= max_rows:
        return F.broadcast(side)
    return side


def distinct_keys(keys: DataFrame, key: str, max_broadcast_rows: int = DEFAULT_BROADCAST_ROWS) -> DataFrame:
    """The distinct non-null values of ``key`` as column ``_anti_key``, hinted for broadcast when small enough."""
    prepared = keys.select(F.col(key).alias("_anti_key")).where(F.col("_anti_key").isNotNull()).distinct()
    return broadcast_if_small(prepared, max_broadcast_rows)


def anti_join_on(
    left: DataFrame,
    right_keys: DataFrame,
    left_key: str,
    right_key: str,
    max_broadcast_rows: int = DEFAULT_BROADCAST_ROWS,
    *,
    prepared: bool = False,
) -> DataFrame:
    """Rows of ``left`` whose ``left_key`` equals no ``right_key`` (nulls on the right never match).

    With ``prepared``, ``right_keys`` is already the output of
    :func:`distinct_keys` (for example cached once for a whole stream).
    """
    keys = right_keys if prepared else distinct_keys(right_keys, right_key, max_broadcast_rows)
    return left.join(keys, left[left_key] == keys["_anti_key"], "left_anti")
