"""Starting and draining streaming queries."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery


def processing_time(interval: str) -> dict:
    """Trigger every ``interval`` (for example ``"30 seconds"``)."""
    return {"processingTime": interval}


AVAILABLE_NOW = {"availableNow": True}

#: Where streams keep their state unless the session names another place: on the
#: executors' disks.  Spark's own default holds every key in memory.
STATE_STORE = {
    "spark.sql.streaming.stateStore.providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
    "spark.sql.streaming.stateStore.rocksdb.blockCacheSizeMB": "64",
}


@contextmanager
def state_on_disk(spark: SparkSession) -> Iterator[None]:
    """Streams started inside keep their state on disk; a state store that the session names itself is left alone."""
    provider = next(iter(STATE_STORE))
    added = {} if spark.conf.get(provider, None) else {k: v for k, v in STATE_STORE.items() if spark.conf.get(k, None) is None}
    for key, value in added.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key in added:
            spark.conf.unset(key)


class StreamJob:
    """A started stream and what it has stored so far.

    ``query`` is Spark's handle on the stream.  A stream that was started to
    drain its input has already ended; its results can still be read.
    """

    def __init__(self, query: StreamingQuery, read: Callable[[], DataFrame]):
        self.query = query
        self._read = read

    def result(self) -> DataFrame:
        """The results as they stand now; call again for later ones."""
        return self._read()

    def catch_up(self) -> None:
        """Wait until everything that has arrived by now is taken in."""
        self.query.processAllAvailable()

    def stop(self) -> None:
        """Stop the stream.  Started again with the same job folder, it goes on from here."""
        self.query.stop()


def run_foreach_batch(
    stream: DataFrame,
    handler,
    checkpoint: str,
    trigger: dict,
    *,
    name: str | None = None,
    output_mode: str = "append",
) -> StreamingQuery:
    """Run ``handler(batch_df, batch_id)`` on each micro-batch.

    With an ``availableNow`` or ``once`` trigger the call returns after the
    input is drained, re-raising any failure; otherwise it returns the running
    query.  The checkpoint records which batches are committed, so a restart
    with the same ``checkpoint`` resumes after the last committed batch and
    replays at most the one in flight.
    """
    writer = stream.writeStream.foreachBatch(handler).option("checkpointLocation", checkpoint).outputMode(output_mode)
    if name:
        writer = writer.queryName(name)
    with state_on_disk(stream.sparkSession):
        query = writer.trigger(**trigger).start()
    if trigger.get("availableNow") or trigger.get("once"):
        query.awaitTermination()
        if query.exception() is not None:
            raise RuntimeError(f"streaming query failed: {query.exception()}")
    return query
