"""Whether the records have arrived: completeness of each day's clicks, and records lost on the way."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logtide.operators.running import running
from logtide.operators.tables import stored
from logtide.plans.clickstream import COURSE_CLICKS_SQL, click_day, parse_click_records
from logtide.schemas import RECORD_KEY
from logtide.session import read_table, table_path
from logtide.sources.messages import once_per_record, read_record_files


def click_completeness(clicks: DataFrame, percent: int = 99) -> DataFrame:
    """Per event day when its clicks had arrived: (day, click_count, on_time_clicks, nearly_complete_at, complete_at).

    ``clicks`` has ``day`` (``yyyyMMdd``) and ``timestamp``, the arrival.
    ``on_time_clicks`` arrived before the day was over in UTC;
    ``nearly_complete_at`` is the first arrival by which ``percent`` of the
    day's clicks were there.  Clicks are counted per moment and totalled along the sorted
    arrivals, so a busy day is spread over many tasks.
    """
    moments = stored(clicks.groupBy("day", "timestamp").agg(F.count(F.lit(1)).alias("clicks")), "click-arrivals")
    so_far = running(moments, ["day", "timestamp"], {"arrived": "clicks"}, by="day")
    over = (F.unix_date(F.to_date("day", "yyyyMMdd")).cast("bigint") + 1) * 86_400_000_000
    on_time = F.sum(F.when(F.unix_micros("timestamp") < over, F.col("clicks")).otherwise(0))
    days = moments.groupBy("day").agg(F.sum("clicks").alias("click_count"), on_time.alias("on_time_clicks"), F.max("timestamp").alias("complete_at"))
    enough = F.when(F.col("arrived") * 100 >= F.col("click_count") * percent, F.col("timestamp"))
    nearly = so_far.join(days.select("day", "click_count"), "day").groupBy("day").agg(F.min(enough).alias("nearly_complete_at"))
    return days.join(nearly, "day").select("day", "click_count", "on_time_clicks", "nearly_complete_at", "complete_at")


def stored_runs(records: DataFrame) -> DataFrame:
    """Runs of offsets without a gap: (topic, partition, first_offset, last_offset, row_count, first_time, last_time).

    Offsets between two runs of a partition were lost.  Repeated deliveries
    count as rows of their run.  Within a run, an offset less its rank in the
    partition stays the same; ranks are counted along the sorted offsets, so a partition with most records is no
    burden on one task.
    """
    source = F.concat_ws(":", F.col("partition").cast("string"), "topic").alias("source")
    offsets = records.groupBy("topic", "partition", "offset").agg(F.count(F.lit(1)).alias("rows"), F.min("timestamp").alias("first_time"), F.max("timestamp").alias("last_time"))
    ranked = running(stored(offsets.select(source, "*", F.lit(1).cast("bigint").alias("one")), "stored-offsets"), ["source", "offset"], {"rank": "one"}, by="source")
    runs = ranked.groupBy("topic", "partition", (F.col("offset") - F.col("rank")).alias("run")).agg(
        F.min("offset").alias("first_offset"), F.max("offset").alias("last_offset"), F.sum("rows").cast("bigint").alias("row_count"), F.min("first_time").alias("first_time"), F.max("last_time").alias("last_time")
    )
    return runs.drop("run")


def daily_click_completeness_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """From when on each day's click counters can be trusted."""
    parsed = parse_click_records(read_record_files(spark, table_path(tables_dir, "access_messages")), keep=["timestamp"])
    clicks = parsed.where("reason IS NULL AND course_id <> 0").select(*RECORD_KEY, click_day().alias("day"), "timestamp")
    return click_completeness(once_per_record(clicks))


def message_loss_audit_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where records of the click and telemetry topics were lost on their way into storage."""
    tables = [read_table(spark, tables_dir, name).select(*RECORD_KEY, "timestamp") for name in ("access_messages", "app_messages")]
    return stored_runs(reduce(DataFrame.union, tables))


#: DuckDB check of :func:`daily_click_completeness_from_tables`.
DAILY_CLICK_COMPLETENESS_SQL = f"""
WITH c AS (
  SELECT substr(k.time, 1, 8) AS day, r."timestamp" AS ts
  FROM ({COURSE_CLICKS_SQL}) k JOIN (SELECT DISTINCT topic, "partition", "offset", "timestamp" FROM access_messages) r USING (topic, "partition", "offset")
), n AS (SELECT *, row_number() OVER (PARTITION BY day ORDER BY ts) AS nth, count(*) OVER (PARTITION BY day) AS total FROM c)
SELECT day, count(*) AS click_count, count_if(epoch_us(ts) < epoch_us(strptime(day, '%Y%m%d') + INTERVAL 1 DAY)) AS on_time_clicks,
  min(ts) FILTER (nth * 100 >= total * 99) AS nearly_complete_at, max(ts) AS complete_at FROM n GROUP BY day
"""

#: DuckDB check of :func:`message_loss_audit_from_tables`.
MESSAGE_LOSS_AUDIT_SQL = """
WITH a AS (
  SELECT topic, "partition", "offset", "timestamp" FROM access_messages UNION ALL SELECT topic, "partition", "offset", "timestamp" FROM app_messages
), r AS (SELECT *, "offset" - dense_rank() OVER (PARTITION BY topic, "partition" ORDER BY "offset") AS run FROM a)
SELECT topic, "partition", min("offset") AS first_offset, max("offset") AS last_offset, count(*) AS row_count,
  min("timestamp") AS first_time, max("timestamp") AS last_time FROM r GROUP BY topic, "partition", run
"""
