"""Record counts per interval of a message stream."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from logtide.operators.counters import BatchDeltaStore
from logtide.schemas import RECORD_KEY
from logtide.streaming.clickstream import distinct_records
from logtide.streaming.runner import StreamJob, run_foreach_batch

COUNTS = T.StructType([T.StructField("batch_start", T.TimestampType()), T.StructField("record_count", T.LongType())])


def run_record_counts(
    records: DataFrame,
    job_dir: str,
    trigger: dict,
    *,
    interval: str = "5 seconds",
    time_col: str = "timestamp",
    dedupe: str | None = "exact",
    report=print,
) -> StreamJob:
    """Records per interval of the record timestamp, each (topic, partition, offset) once.

    Malformed or null values count as records.  Each micro-batch's counts are
    printed and stored as a replaceable delta.  Result: (batch_start,
    record_count), one row per interval that holds records.
    """
    store = BatchDeltaStore(records.sparkSession, f"{job_dir}/counts", COUNTS, ["batch_start"], ["record_count"]).create()

    def handle(batch: DataFrame, batch_id: int) -> None:
        counts = batch.groupBy(F.window(time_col, interval).start.alias("batch_start")).agg(
            F.count(F.lit(1)).alias("record_count")
        ).persist()
        store.write(counts, batch_id)
        total = counts.agg(F.sum("record_count")).first()[0] or 0
        report(f"batch {batch_id}: {total} records")
        counts.show(10, truncate=False)
        counts.unpersist()

    # Only what is counted goes through the search for copies, not the messages themselves.
    needed = records.select(*RECORD_KEY, time_col)
    return StreamJob(run_foreach_batch(distinct_records(needed, dedupe), handle, f"{job_dir}/checkpoint", trigger), store.totals)
