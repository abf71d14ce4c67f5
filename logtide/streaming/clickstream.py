"""Streaming click counters: access-log records to day-to-date course and search counters.

Each micro-batch is parsed once and persisted; its record count is reported,
malformed lines go to the rejects store, and the course and search counts go
to their delta stores.  A record delivered again in a later batch (same
topic, partition and offset) is dropped by the stream's de-duplication, so
each record counts once; late clicks add to their own event day (there is
no watermark on event time).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from logtide.operators.counters import BatchDeltaStore
from logtide.plans.clickstream import click_keys, daily_counters, parse_click_records, rejected_records
from logtide.schemas import RECORD_KEY
from logtide.streaming.runner import run_foreach_batch

COURSE_DELTA = T.StructType(
    [T.StructField("day", T.StringType()), T.StructField("course_id", T.IntegerType()), T.StructField("click_count", T.LongType())]
)
SEARCH_DELTA = T.StructType(
    [
        T.StructField("day", T.StringType()),
        T.StructField("host", T.StringType()),
        T.StructField("course_id", T.IntegerType()),
        T.StructField("click_count", T.LongType()),
    ]
)
REJECTS = T.StructType(
    [
        T.StructField("topic", T.StringType()),
        T.StructField("partition", T.IntegerType()),
        T.StructField("offset", T.LongType()),
        T.StructField("raw", T.BinaryType()),
        T.StructField("reason", T.StringType()),
    ]
)
BATCH_STATS = T.StructType([T.StructField("record_count", T.LongType())])


def distinct_records(records: DataFrame, dedupe: str | None = "exact") -> DataFrame:
    """Drop records already seen in earlier batches (same topic, partition and offset).

    ``"exact"`` remembers every record key (right for any order; state grows
    with the stream, on disk: see :data:`logtide.streaming.runner.STATE_STORE`).
    There is no watermark, so a late record is never dropped.  ``None`` skips
    the step: right for Spark's Kafka source, which never delivers an offset
    twice (a replayed micro-batch is absorbed by the sinks' per-batch overwrite).
    """
    if dedupe is None:
        return records
    if dedupe != "exact":
        raise ValueError(f'dedupe must be "exact" or None, not {dedupe!r}')
    return records.dropDuplicates(RECORD_KEY)


class ClickCounterStores:
    """The stores one click-counter job writes, all under ``job_dir``; each method reads them anew.

    ``query`` is the stream that fills them, once it has been started.
    """

    query: StreamingQuery | None = None

    def __init__(self, spark: SparkSession, job_dir: str):
        self.course = BatchDeltaStore(spark, f"{job_dir}/course_deltas", COURSE_DELTA, ["day", "course_id"], ["click_count"])
        self.search = BatchDeltaStore(spark, f"{job_dir}/search_deltas", SEARCH_DELTA, ["day", "host", "course_id"], ["click_count"])
        self.rejects = BatchDeltaStore(spark, f"{job_dir}/rejects", REJECTS, RECORD_KEY, [])
        self.stats = BatchDeltaStore(spark, f"{job_dir}/batch_stats", BATCH_STATS, [], ["record_count"])

    def create(self) -> "ClickCounterStores":
        for store in (self.course, self.search, self.rejects, self.stats):
            store.create()
        return self

    def course_table(self) -> DataFrame:
        """Course counters: (day, course_id, day_course, click_count)."""
        t = self.course.totals()
        return t.select("day", "course_id", F.concat_ws("_", "day", F.col("course_id").cast("string")).alias("day_course"), "click_count")

    def search_table(self) -> DataFrame:
        """Search counters: (day, host, course_id, day_search_course, click_count)."""
        t = self.search.totals()
        key = F.concat(F.col("day"), F.lit("_"), F.col("host"), F.lit("-"), F.col("course_id").cast("string"))
        return t.select("day", "host", "course_id", key.alias("day_search_course"), "click_count")

    def rejected(self) -> DataFrame:
        return self.rejects.deltas().drop("batch_id").distinct()

    def record_counts(self) -> DataFrame:
        """Records per micro-batch: (batch_id, record_count)."""
        return self.stats.deltas().where(F.col("batch_id") >= 0).select("batch_id", "record_count")


def click_counter_handler(stores: ClickCounterStores, *, url_prefix: str = "class", compact_every: int = 50, report=print):
    """The per-batch work of the click-counter job.

    Counters are compacted every ``compact_every`` batches, so a reader sums
    one snapshot and at most that many newer deltas.
    """

    def handle(batch: DataFrame, batch_id: int) -> None:
        # Cache only what the outputs need; raw bytes are kept for rejects alone.
        parsed = (
            parse_click_records(batch, url_prefix=url_prefix)
            .select(*RECORD_KEY, F.when(F.col("reason").isNotNull(), F.col("raw")).alias("raw"), "reason", "ip", "time", "course_id", "status_code", "referer")
            .persist()
        )
        try:
            # The record count is observed while the rejects are written: no extra pass.
            counted = Observation(f"click_records_{batch_id}")
            stores.rejects.write(rejected_records(parsed.observe(counted, F.count(F.lit(1)).alias("n"))), batch_id)
            n = int(counted.get["n"])
            report(f"batch {batch_id}: {n} records")
            stores.stats.write(batch.sparkSession.createDataFrame([(n,)], BATCH_STATS), batch_id)
            course, search = daily_counters(click_keys(parsed))
            stores.course.write(course.select("day", "course_id", "click_count"), batch_id)
            stores.search.write(search.select("day", "host", "course_id", "click_count"), batch_id)
            if compact_every and batch_id > 0 and batch_id % compact_every == 0:
                stores.course.compact(batch_id)
                stores.search.compact(batch_id)
        finally:
            parsed.unpersist()

    return handle


def run_click_counters(
    records: DataFrame,
    job_dir: str,
    trigger: dict,
    *,
    dedupe: str | None = "exact",
    url_prefix: str = "class",
    compact_every: int = 50,
) -> ClickCounterStores:
    """Run the click-counter job over a stream of message records; returns its stores.

    ``records`` has the message-record layout (a topic read by offset or as a
    consumer group, or landed record files); ``dedupe`` is passed to
    :func:`distinct_records`.  Only the record key and the message itself are
    sent on to it.  Re-running with the same ``job_dir`` resumes from its checkpoint.
    """
    stores = ClickCounterStores(records.sparkSession, job_dir).create()
    stores.query = run_foreach_batch(
        distinct_records(records.select(*RECORD_KEY, "value"), dedupe),
        click_counter_handler(stores, url_prefix=url_prefix, compact_every=compact_every),
        f"{job_dir}/checkpoint",
        trigger,
    )
    return stores

