"""The cell-write log of the wide-column counter tables.

Every write sets one cell (table, row key, family, qualifier) and leaves the
row's other cells alone; ``seq`` orders the writes.  Applying the log is a
"latest write per cell" aggregation, which combines map-side, so a hot row
written millions of times costs one partial row per input partition.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logtide.functions.numbers import strict_int, strict_long
from logtide.session import read_table

CELL = ["table_name", "row_key", "family", "qualifier"]


def latest_cells(puts: DataFrame) -> DataFrame:
    """One row per cell ever written: the value and seq of its latest write.

    The result does not depend on read order: the largest ``seq`` wins.  The
    aggregate keeps (seq, value) pairs, so Spark runs it sort-based, with a
    partial aggregate on each input partition before the shuffle; that beats
    finding each cell's largest seq and joining the whole log back on it.
    """
    latest = F.max(F.struct("seq", "value")).alias("_latest")
    return puts.groupBy(*CELL).agg(latest).select(*CELL, "_latest.value", "_latest.seq")


def course_counters(cells: DataFrame) -> DataFrame:
    """Course click counters from applied cells: (day_course, day, course_id, click_count)."""
    return cells.select(
        F.col("row_key").alias("day_course"),
        F.substring_index("row_key", "_", 1).alias("day"),
        strict_int(F.when(F.col("row_key").contains("_"), F.expr("substring(row_key, instr(row_key, '_') + 1)"))).alias("course_id"),
        strict_long("value").alias("click_count"),
    )


def first_rows(df: DataFrame, order_by: str, n: int = 10) -> DataFrame:
    """The ``n`` rows with the smallest ``order_by`` (all rows if fewer), in ascending order."""
    return df.orderBy(order_by).limit(n)


def cell_upsert_sink_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every cell's latest value after applying the write log."""
    return latest_cells(read_table(spark, tables_dir, "cell_puts").select(*CELL, "value", "seq"))


def course_counter_scan_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current course click counters read from the write log as typed rows."""
    puts = read_table(spark, tables_dir, "cell_puts").where(
        (F.col("table_name") == "course_clickcount") & (F.col("family") == "info") & (F.col("qualifier") == "click_count")
    )
    return course_counters(latest_cells(puts.select(*CELL, "value", "seq")))


def first_rows_from_tables(spark: SparkSession, tables_dir: str, n: int = 10) -> DataFrame:
    """Preview of the write log: its first ``n`` writes in write order."""
    return first_rows(read_table(spark, tables_dir, "cell_puts"), "seq", n)


#: DuckDB check of :func:`cell_upsert_sink_from_tables`: latest write per cell.
CELL_UPSERT_SQL = """
SELECT table_name, row_key, family, qualifier, arg_max(value, seq) AS value, max(seq) AS seq
FROM cell_puts GROUP BY table_name, row_key, family, qualifier
"""

#: DuckDB check of :func:`course_counter_scan_from_tables`.
COURSE_COUNTER_SCAN_SQL = f"""
WITH c AS ({CELL_UPSERT_SQL}),
k AS (
  SELECT row_key, value, CASE WHEN strpos(row_key, '_') > 0 THEN substr(row_key, strpos(row_key, '_') + 1) END AS rest
  FROM c WHERE table_name = 'course_clickcount' AND family = 'info' AND qualifier = 'click_count'
)
SELECT row_key AS day_course, split_part(row_key, '_', 1) AS day,
  CASE WHEN regexp_full_match(rest, '[+-]?[0-9]+') THEN TRY_CAST(rest AS INTEGER) END AS course_id,
  CASE WHEN regexp_full_match(value, '[+-]?[0-9]+') THEN TRY_CAST(value AS BIGINT) END AS click_count
FROM k
"""

#: DuckDB check of :func:`first_rows_from_tables` (n = 10).
FIRST_ROWS_SQL = "SELECT * FROM cell_puts ORDER BY seq LIMIT 10"
