"""Stored click and app counters compared with the logs they were counted from."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from logtide.functions.numbers import strict_long
from logtide.plans.cells import CELL, CELL_UPSERT_SQL, latest_cells
from logtide.plans.clickstream import DAILY_COURSE_CLICKS_SQL, DAILY_SEARCH_CLICKS_SQL, click_keys, parse_click_records
from logtide.plans.telemetry import DAILY_APP_METRICS_SQL, daily_app_metrics_of, flatten_items, parse_app_records, valid_messages
from logtide.session import read_table, table_path
from logtide.sources.messages import once_per_record, read_record_files

COUNTER = ["table_name", "row_key", "qualifier"]
#: Stored name of each app measure.
APP_CELLS = {"period": "period", "newUser": "new_user", "online": "online", "flow": "flow"}


def click_counters(records: DataFrame) -> DataFrame:
    """Course and search counters of click records under their stored names: (table_name, row_key, qualifier, recomputed).

    One pass: each click names the counters that it adds to.
    """
    clicks = once_per_record(click_keys(parse_click_records(records)))
    course, day = F.col("course_id").cast("string"), F.col("day")

    def counter(table: str, key: Column) -> Column:
        return F.struct(F.lit(table).alias("table_name"), key.alias("row_key"))

    own = counter("course_clickcount", F.concat_ws("_", day, course))
    search = counter("course_search_clickcount", F.concat(day, F.lit("_"), F.col("host"), F.lit("-"), course))
    named = clicks.select(F.inline(F.when(F.col("host") != "", F.array(own, search)).otherwise(F.array(own))))
    return named.groupBy("table_name", "row_key").agg(F.count(F.lit(1)).alias("recomputed")).select("table_name", "row_key", F.lit("click_count").alias("qualifier"), "recomputed")


def app_counters(records: DataFrame) -> DataFrame:
    """The four daily counters of telemetry records under their stored names."""
    daily = daily_app_metrics_of(flatten_items(valid_messages(parse_app_records(records))))
    cells = F.array(*[F.struct(F.lit(stored).alias("qualifier"), F.col(own).alias("recomputed")) for stored, own in APP_CELLS.items()])
    return daily.select(F.lit("app_source").alias("table_name"), F.col("key").alias("row_key"), F.inline(cells))


def audit_counters(cells: DataFrame, recomputed: DataFrame) -> DataFrame:
    """Counters whose stored value isn't the recomputed one: (table_name, row_key, qualifier, stored, recomputed).

    A counter that one side lacks is 0 there.  A stored value that isn't a
    64-bit integer is null and always reported.  Recomputed counters that
    share a row key add up.  Both sides are summed in one grouping, so no join is needed.
    """
    kept = F.col("family") == "info"
    known = (F.col("table_name").isin("course_clickcount", "course_search_clickcount") & (F.col("qualifier") == "click_count")) | (
        (F.col("table_name") == "app_source") & F.col("qualifier").isin(*APP_CELLS)
    )
    stored = cells.where(kept & known).select(*COUNTER, F.lit(True).alias("held"), strict_long("value").alias("stored"), F.lit(0).cast("bigint").alias("recomputed"))
    logged = recomputed.select(*COUNTER, F.lit(False), F.lit(None).cast("bigint"), "recomputed")
    both = stored.union(logged).groupBy(*COUNTER).agg(F.max("held").alias("held"), F.max("stored").alias("stored"), F.sum("recomputed").cast("bigint").alias("recomputed"))
    values = both.select(*COUNTER, F.when(F.col("held"), F.col("stored")).otherwise(0).alias("stored"), "recomputed")
    return values.where(~F.col("stored").eqNullSafe(F.col("recomputed")))


def counter_store_audit_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored counters of the cell-write log that disagree with the click log and the telemetry messages."""
    cells = latest_cells(read_table(spark, tables_dir, "cell_puts").select(*CELL, "value", "seq"))
    clicks, messages = (read_record_files(spark, table_path(tables_dir, name)) for name in ("access_messages", "app_messages"))
    return audit_counters(cells, click_counters(clicks).union(app_counters(messages)))


#: DuckDB check of :func:`counter_store_audit_from_tables`: an outer join of cells and counters.
COUNTER_STORE_AUDIT_SQL = f"""
WITH daily AS MATERIALIZED ({DAILY_APP_METRICS_SQL}), logged AS (
  SELECT table_name, row_key, qualifier, CAST(sum(n) AS BIGINT) AS n FROM (
    SELECT 'course_clickcount' AS table_name, day_course AS row_key, 'click_count' AS qualifier, click_count AS n FROM ({DAILY_COURSE_CLICKS_SQL})
    UNION ALL SELECT 'course_search_clickcount', day_search_course, 'click_count', click_count FROM ({DAILY_SEARCH_CLICKS_SQL})
    UNION ALL SELECT 'app_source', key, 'period', period FROM daily UNION ALL SELECT 'app_source', key, 'newUser', new_user FROM daily
    UNION ALL SELECT 'app_source', key, 'online', online FROM daily UNION ALL SELECT 'app_source', key, 'flow', flow FROM daily
  ) GROUP BY ALL
), cells AS (
  SELECT table_name, row_key, qualifier, CASE WHEN regexp_full_match(value, '[+-]?[0-9]+') THEN TRY_CAST(value AS BIGINT) END AS v, true AS held
  FROM ({CELL_UPSERT_SQL}) WHERE family = 'info' AND (table_name, qualifier) IN (('course_clickcount', 'click_count'),
    ('course_search_clickcount', 'click_count'), ('app_source', 'period'), ('app_source', 'newUser'), ('app_source', 'online'), ('app_source', 'flow'))
)
SELECT table_name, row_key, qualifier, CASE WHEN held THEN v ELSE 0 END AS stored, coalesce(n, 0) AS recomputed
FROM cells FULL JOIN logged USING (table_name, row_key, qualifier)
WHERE (CASE WHEN held THEN v ELSE 0 END) IS DISTINCT FROM coalesce(n, 0)
"""
