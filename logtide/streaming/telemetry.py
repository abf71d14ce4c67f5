"""Streaming app counters: telemetry messages to daily per-package counters, published periodically.

Each micro-batch's counter increments are stored as a replaceable delta.
Every ``publish_every`` non-empty batches (the 1st, 11th, 21st, ... with the
default of 10) the totals are published: the last published table plus the
deltas written since, so no batch in between is lost.  The batch count comes
from the stored batch log, so the cadence survives restarts.  A bounded run
publishes once more when it ends.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from logtide.operators.counters import BatchDeltaStore
from logtide.plans.telemetry import (
    accumulate,
    flatten_items,
    metric_rows,
    parse_app_records,
    rejected_messages,
    sum_metrics,
    valid_messages,
)
from logtide.schemas import APP_COUNTERS, APP_MEASURES, RECORD_KEY
from logtide.streaming.clickstream import distinct_records
from logtide.streaming.runner import run_foreach_batch

BATCH_LOG = T.StructType([T.StructField("records", T.LongType()), T.StructField("non_empty_so_far", T.LongType())])
PUBLISHED = T.StructType([T.StructField("version", T.LongType()), T.StructField("up_to_batch", T.LongType())])
REJECTS = T.StructType(
    [
        T.StructField("topic", T.StringType()),
        T.StructField("partition", T.IntegerType()),
        T.StructField("offset", T.LongType()),
        T.StructField("raw", T.BinaryType()),
        T.StructField("reason", T.StringType()),
    ]
)


class AppCounterStores:
    """Deltas, batch log, rejects and published versions of one app-counter job.

    ``query`` is the stream that fills them, once it has been started.
    """

    query: StreamingQuery | None = None

    def __init__(self, spark: SparkSession, job_dir: str, base: DataFrame | None = None):
        self.spark = spark
        self.job_dir = job_dir.rstrip("/")
        self.deltas = BatchDeltaStore(spark, f"{job_dir}/deltas", APP_COUNTERS, ["key"], APP_MEASURES)
        self.batch_log = BatchDeltaStore(spark, f"{job_dir}/batch_log", BATCH_LOG, [], ["records", "non_empty_so_far"])
        self.rejects = BatchDeltaStore(spark, f"{job_dir}/rejects", REJECTS, RECORD_KEY, [])
        self.base = base

    def create(self) -> "AppCounterStores":
        for store in (self.deltas, self.batch_log, self.rejects):
            store.create()
        return self

    def non_empty_before(self, batch_id: int) -> int:
        """Non-empty batches stored before ``batch_id``, read from the previous batch's log entry.

        Every batch logs the running count, so this reads one small folder
        however long the stream has run; a replayed batch reads the same entry.
        """
        row = self.batch_log.deltas(after_batch=batch_id - 2, up_to_batch=batch_id - 1).agg(F.max("non_empty_so_far")).first()
        if row[0] is None and batch_id > 0:
            # No entry for the previous id: take the latest entry before this batch.
            row = self.batch_log.deltas(up_to_batch=batch_id - 1).agg(F.max("non_empty_so_far")).first()
        return int(row[0] or 0)

    def _published_log(self) -> DataFrame:
        return self.spark.read.schema(PUBLISHED).json(f"{self.job_dir}/published/_log")

    def last_published(self) -> tuple[int, int] | None:
        """(version, up_to_batch) of the latest publication, or None."""
        try:
            row = self._published_log().orderBy(F.col("version").desc()).first()
        except Exception as err:
            if "PATH_NOT_FOUND" in str(err) or "does not exist" in str(err):
                return None
            raise
        return None if row is None else (int(row["version"]), int(row["up_to_batch"]))

    def published(self) -> DataFrame:
        """The latest published counter table (the base table when nothing was published yet)."""
        last = self.last_published()
        if last is None:
            if self.base is not None:
                return self.base
            return self.spark.createDataFrame([], APP_COUNTERS)
        return self.spark.read.schema(APP_COUNTERS).parquet(f"{self.job_dir}/published/v={last[0]}")

    def publish(self, up_to_batch: int) -> int:
        """Publish totals through ``up_to_batch``: last publication plus the newer deltas."""
        last = self.last_published()
        if last is not None and last[1] >= up_to_batch:
            return last[0]
        after = -1 if last is None else last[1]
        new = self.deltas.totals(after_batch=after, up_to_batch=up_to_batch)
        totals = accumulate(new, self.published())
        version = 1 if last is None else last[0] + 1
        totals.write.mode("overwrite").parquet(f"{self.job_dir}/published/v={version}")
        self.spark.createDataFrame([(version, up_to_batch)], PUBLISHED).coalesce(1).write.mode("append").json(
            f"{self.job_dir}/published/_log"
        )
        return version


def app_counter_handler(stores: AppCounterStores, *, publish_every: int = 10, zone: str = "UTC", report=print):
    """Per-batch work: parse, count, store the delta, publish on the cadence."""

    # Within one run batch ids arrive in order, so the running count of
    # non-empty batches is carried here; the stored log is read only on the
    # first batch after a (re)start or when ids do not follow on.
    last = {"batch_id": None, "non_empty": None}

    def handle(batch: DataFrame, batch_id: int) -> None:
        # Cache only what the outputs need; raw bytes are kept for rejects alone.
        parsed = (
            parse_app_records(batch)
            .select(*RECORD_KEY, F.when(F.col("reason").isNotNull(), F.col("raw")).alias("raw"), "user_id", "active_app", "time_ms", "items", "reason")
            .persist()
        )
        try:
            # The record count is observed while the rejects are written: no extra pass.
            counted = Observation(f"app_records_{batch_id}")
            stores.rejects.write(rejected_messages(parsed.observe(counted, F.count(F.lit(1)).alias("n"))), batch_id)
            n_records = int(counted.get["n"])
            rows = metric_rows(flatten_items(valid_messages(parsed)), zone)
            stores.deltas.write(sum_metrics(rows), batch_id)
            if last["batch_id"] is not None and last["batch_id"] == batch_id - 1:
                before = last["non_empty"]
            else:
                before = stores.non_empty_before(batch_id)
            ordinal = before + (1 if n_records else 0)
            log_row = batch.sparkSession.createDataFrame([(int(n_records), ordinal)], BATCH_LOG)
            stores.batch_log.write(log_row, batch_id)
            last.update(batch_id=batch_id, non_empty=ordinal)
            if n_records == 0:
                return
            if ordinal % publish_every == 1 or publish_every == 1:
                version = stores.publish(batch_id)
                report(f"batch {batch_id}: non-empty batch {ordinal}, published version {version}")
        finally:
            parsed.unpersist()

    return handle


def run_app_counters(
    records: DataFrame,
    job_dir: str,
    trigger: dict,
    *,
    base: DataFrame | None = None,
    publish_every: int = 10,
    dedupe: str | None = "exact",
    zone: str = "UTC",
) -> AppCounterStores:
    """Run the app-counter job over a stream of telemetry message records.

    ``base`` is an optional stored counter table (key, period, new_user,
    online, flow) that the counters add to.  A bounded run (``availableNow``)
    publishes the final totals when it ends.  Re-running with the same
    ``job_dir`` resumes from its checkpoint.
    """
    stores = AppCounterStores(records.sparkSession, job_dir, base).create()
    stores.query = run_foreach_batch(
        distinct_records(records, dedupe),
        app_counter_handler(stores, publish_every=publish_every, zone=zone),
        f"{job_dir}/checkpoint",
        trigger,
    )
    if trigger.get("availableNow") or trigger.get("once"):
        last_batch = stores.batch_log.deltas().agg(F.max("batch_id")).first()[0]
        if last_batch is not None and last_batch >= 0:
            stores.publish(int(last_batch))
    return stores
