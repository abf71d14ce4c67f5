"""Streaming JSON behaviour messages: parse with a declared schema and project user and day."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from logtide.operators.counters import BatchDeltaStore
from logtide.schemas import BEHAVIOR
from logtide.streaming.runner import StreamJob, run_foreach_batch

USER_DAY = T.StructType([T.StructField("user_id", T.LongType()), T.StructField("day", T.StringType())])


def run_json_project(messages: DataFrame, job_dir: str, trigger: dict, *, value: str = "value", console_rows: int = 10) -> StreamJob:
    """Parse each JSON message and keep (user_id, day); batches without messages are skipped.

    Every message gives one row, repeated messages repeated.
    """
    spark = messages.sparkSession
    store = BatchDeltaStore(spark, f"{job_dir}/rows", USER_DAY, [], []).create()

    def handle(batch: DataFrame, batch_id: int) -> None:
        if batch.isEmpty():
            return
        parsed = batch.select(F.from_json(F.col(value), BEHAVIOR).alias("m")).select(
            F.col("m.userId").alias("user_id"), F.col("m.day").alias("day")
        )
        store.write(parsed, batch_id)
        if console_rows:
            parsed.show(console_rows, truncate=False)

    return StreamJob(run_foreach_batch(messages, handle, f"{job_dir}/checkpoint", trigger), lambda: store.deltas().select("user_id", "day"))
