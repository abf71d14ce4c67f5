"""Streaming blacklist filter: each batch of visit lines against a static blacklist."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import types as T

from logtide.operators.counters import BatchDeltaStore
from logtide.operators.joins import distinct_keys
from logtide.plans.blacklist import filter_blacklisted
from logtide.streaming.runner import StreamJob, run_foreach_batch

LINES = T.StructType([T.StructField("line_id", T.LongType()), T.StructField("value", T.StringType())])


def run_blacklist_filter(lines: DataFrame, blacklist: DataFrame, job_dir: str, trigger: dict, *, console_rows: int = 10) -> StreamJob:
    """Filter each batch of (line_id, value) visit lines; the result holds the kept lines, one per line id.

    The blacklist is read once (cached, de-duplicated) and joined to every
    batch; malformed lines go to a quarantine store and never stop the job.
    Each batch's kept lines are printed.
    """
    spark = lines.sparkSession
    names = distinct_keys(blacklist, "name").cache()
    kept_store = BatchDeltaStore(spark, f"{job_dir}/kept", LINES, ["line_id"], []).create()
    quarantine = BatchDeltaStore(spark, f"{job_dir}/malformed", LINES, ["line_id"], []).create()

    def handle(batch: DataFrame, batch_id: int) -> None:
        once = batch.select("line_id", "value").distinct()
        kept, malformed = filter_blacklisted(once, names, prepared=True)
        kept = kept.persist()
        kept_store.write(kept, batch_id)
        quarantine.write(malformed, batch_id)
        if console_rows:
            kept.show(console_rows, truncate=False)
        kept.unpersist()

    return StreamJob(run_foreach_batch(lines, handle, f"{job_dir}/checkpoint", trigger), lambda: kept_store.deltas().select("line_id", "value").distinct())
