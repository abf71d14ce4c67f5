"""The most clicked courses of the past hour, kept while clicks arrive."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from logtide.functions.times import local_to_epoch_millis
from logtide.operators.counters import BatchDeltaStore
from logtide.plans.clickstream import COURSE_CLICKS_SQL, parse_click_records
from logtide.streaming.clickstream import distinct_records
from logtide.streaming.runner import StreamJob, run_foreach_batch

SLOTS = T.StructType([T.StructField("slot", T.LongType()), T.StructField("course_id", T.IntegerType()), T.StructField("click_count", T.LongType())])


def hot_courses(slots: DataFrame, slot_s: int, span_s: int, k: int) -> DataFrame:
    """The ``k`` courses with most clicks in every window of ``span_s`` seconds: (window_end, position, course_id, click_count)."""
    ends = F.explode(F.sequence(F.col("slot") + 1, F.col("slot") + span_s // slot_s)).alias("end")
    windows = slots.select(ends, "course_id", "click_count").groupBy("end", "course_id").agg(F.sum("click_count").cast("bigint").alias("click_count"))
    best = Window.partitionBy("end").orderBy(F.desc("click_count"), "course_id")
    ranked = windows.withColumn("position", F.row_number().over(best)).where(F.col("position") <= k)
    return ranked.select(F.timestamp_seconds(F.col("end") * slot_s).alias("window_end"), "position", "course_id", "click_count")


def run_hot_courses(records: DataFrame, job_dir: str, trigger: dict, *, slot_s: int = 300, span_s: int = 3600, k: int = 10, dedupe: str | None = "exact") -> StreamJob:
    """Rank courses by their clicks of the past hour, anew every five minutes.

    Result: (window_end, position, course_id, click_count) for every window with clicks.  Windows end at
    multiples of ``slot_s`` seconds since 1970 and hold the clicks of the
    ``span_s`` seconds before, by event time; ties go to the smaller course.

    Clicks are counted once, in the slot that they fall in, and windows are
    put together from slots when the result is read.  A late click,
    however late, therefore counts in all its windows; malformed lines count in none.
    """
    store = BatchDeltaStore(records.sparkSession, f"{job_dir}/slots", SLOTS, ["slot", "course_id"], ["click_count"]).create()

    def handle(batch: DataFrame, batch_id: int) -> None:
        clicks = parse_click_records(batch).where("reason IS NULL AND course_id <> 0")
        slot = F.floor(local_to_epoch_millis("event_time") / (1000 * slot_s)).alias("slot")
        store.write(clicks.groupBy(slot, "course_id").agg(F.count(F.lit(1)).alias("click_count")), batch_id)

    query = run_foreach_batch(distinct_records(records, dedupe), handle, f"{job_dir}/checkpoint", trigger)
    return StreamJob(query, lambda: hot_courses(store.totals(), slot_s, span_s, k))


#: DuckDB check of the ranking over the whole click log: count each window's clicks.
LIVE_HOT_COURSES_SQL = f"""
WITH w AS (
  SELECT (CAST(epoch(strptime(time, '%Y%m%d%H%M%S')) AS BIGINT) // 300 + unnest(range(1, 13))) * 300 AS e, course_id FROM ({COURSE_CLICKS_SQL})
), c AS (SELECT e, course_id, count(*) AS click_count FROM w GROUP BY 1, 2)
SELECT to_timestamp(e) AS window_end, CAST(row_number() OVER best AS INTEGER) AS position, course_id, click_count
FROM c WINDOW best AS (PARTITION BY e ORDER BY click_count DESC, course_id) QUALIFY row_number() OVER best <= 10
"""
