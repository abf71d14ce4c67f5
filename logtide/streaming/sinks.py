"""Console output of a stream."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery


def console_sink(stream: DataFrame, checkpoint: str, trigger: dict, *, num_rows: int = 10, output_mode: str = "append") -> StreamingQuery:
    """Print up to ``num_rows`` rows of every micro-batch to standard output."""
    writer = (
        stream.writeStream.format("console")
        .option("numRows", num_rows)
        .option("truncate", "false")
        .option("checkpointLocation", checkpoint)
        .outputMode(output_mode)
        .trigger(**trigger)
    )
    query = writer.start()
    if trigger.get("availableNow") or trigger.get("once"):
        query.awaitTermination()
    return query
