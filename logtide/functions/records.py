"""Records of every primitive type, derived from an integer."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def wrap_integer(value, bits: int) -> Column:
    """Two's-complement narrowing of an integer to ``bits`` bits (how a JVM ``toShort``/``toByte`` wraps)."""
    c = F.col(value) if isinstance(value, str) else value
    span = 1 << bits
    low = F.pmod(c.cast("bigint"), F.lit(span))
    return F.when(low >= span // 2, low - span).otherwise(low)


def format_records(ids: DataFrame, id_col: str, tag: str) -> DataFrame:
    """One record per integer ``i`` with a column of each primitive type.

    ``col0`` is the key ``row`` + ``i`` zero-padded to three digits; ``col1``
    is true for even ``i``; ``col2`` to ``col6`` and ``col8`` are ``i`` as
    double, float, int, bigint, smallint and tinyint (narrowing wraps
    around); ``col7`` is the label ``String<i>: <tag>``.
    """
    i = F.col(id_col)
    return ids.select(
        F.format_string("row%03d", i).alias("col0"),
        (F.pmod(i, F.lit(2)) == 0).alias("col1"),
        i.cast("double").alias("col2"),
        i.cast("float").alias("col3"),
        wrap_integer(i, 32).cast("int").alias("col4"),
        i.cast("bigint").alias("col5"),
        wrap_integer(i, 16).cast("smallint").alias("col6"),
        F.concat(F.lit("String"), i.cast("string"), F.lit(f": {tag}")).alias("col7"),
        wrap_integer(i, 8).cast("tinyint").alias("col8"),
    )
