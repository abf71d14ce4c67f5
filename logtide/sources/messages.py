"""Message-bus records: reading topics and turning records into text.

A topic is read with Spark's Kafka source, whose rows have the layout in
``logtide.schemas.MESSAGE_RECORD``.  The same layout stored as Parquet (an
archived topic, or a folder that a collector lands records into) reads with
:func:`read_record_files` / :func:`stream_record_files`, so every job below
works on either.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from logtide.functions.text import decode_utf8, strip_control
from logtide.schemas import MESSAGE_RECORD, RECORD_KEY


def kafka_options(
    bootstrap_servers: str,
    *,
    subscribe: str | None = None,
    subscribe_pattern: str | None = None,
    assign: str | None = None,
    starting_offsets: str = "earliest",
    group_id: str | None = None,
    min_partitions: int | None = None,
    max_offsets_per_trigger: int | None = None,
    fail_on_data_loss: bool = True,
) -> dict[str, str]:
    """Options for Spark's Kafka source.

    Exactly one of ``subscribe`` (comma-separated topics), ``subscribe_pattern``
    (a regex) or ``assign`` (JSON of topic partitions) names what to read.
    ``group_id`` joins a named consumer group; ``min_partitions`` asks for at
    least that many input partitions (the throughput knob of a receiver-style
    reader); ``max_offsets_per_trigger`` caps one micro-batch.
    """
    chosen = [x for x in (subscribe, subscribe_pattern, assign) if x]
    if len(chosen) != 1:
        raise ValueError("give exactly one of subscribe, subscribe_pattern or assign")
    opts = {
        "kafka.bootstrap.servers": bootstrap_servers,
        "startingOffsets": starting_offsets,
        "failOnDataLoss": str(fail_on_data_loss).lower(),
    }
    if subscribe:
        opts["subscribe"] = subscribe
    if subscribe_pattern:
        opts["subscribePattern"] = subscribe_pattern
    if assign:
        opts["assign"] = assign
    if group_id:
        opts["kafka.group.id"] = group_id
    if min_partitions:
        opts["minPartitions"] = str(min_partitions)
    if max_offsets_per_trigger:
        opts["maxOffsetsPerTrigger"] = str(max_offsets_per_trigger)
    return opts


def read_kafka_stream(spark: SparkSession, options: dict[str, str]) -> DataFrame:
    """Stream a topic by offset with Spark's Kafka source (needs the connector on the classpath)."""
    return spark.readStream.format("kafka").options(**options).load()


def read_group_stream(spark: SparkSession, bootstrap_servers: str, topics: str, group_id: str, threads: int = 1, read=read_kafka_stream) -> DataFrame:
    """Stream topics as the named consumer group, split for at least ``threads`` tasks.

    The broker sees the group and can grant or meter it.  Which offsets have
    been read is kept in the job's checkpoint, so a restart neither skips nor
    repeats any.  ``read`` opens the stream from the options.
    """
    return read(spark, kafka_options(bootstrap_servers, subscribe=topics, group_id=group_id, min_partitions=threads))


def read_kafka(spark: SparkSession, options: dict[str, str]) -> DataFrame:
    """Read a bounded offset range of a topic as a table."""
    return spark.read.format("kafka").options(**options).load()


def read_record_files(spark: SparkSession, path: str) -> DataFrame:
    """Message records stored as Parquet, read as a bounded table with the declared layout."""
    return spark.read.schema(MESSAGE_RECORD).parquet(path)


def stream_record_files(spark: SparkSession, folder: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Message records landing as Parquet files in ``folder``, read as a stream with the declared layout."""
    reader = spark.readStream.schema(MESSAGE_RECORD)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(folder)


def archive_records(records: DataFrame, name: str, path: str, buckets: int) -> DataFrame:
    """Store message records as a table bucketed by record key; returns it read back by name.

    Copies of a record share (topic, partition, offset), so they fall in one
    bucket: de-duplicating a bucketed archive needs no shuffle, and jobs over
    it only shuffle their (map-side combined) aggregates.  Bucketing by the
    whole key, not by topic partition alone, spreads a hot topic partition
    over all buckets.
    """
    (
        records.write.mode("overwrite")
        .option("path", path)
        .bucketBy(buckets, *RECORD_KEY)
        .sortBy(*RECORD_KEY)
        .saveAsTable(name)
    )
    return records.sparkSession.table(name)


def once_per_record(records: DataFrame) -> DataFrame:
    """Keep one row per (topic, partition, offset).

    Rows that share a record key are copies of one record (a replayed fetch),
    and columns derived from a record are equal across its copies, so
    removing duplicate rows leaves exactly one row per record.  ``distinct``
    plans as a hash aggregation that combines map-side: a record copied many
    times costs one row per input partition in the shuffle, and no sort is
    needed (a key-only ``dropDuplicates`` would keep string columns in sort-
    based aggregation buffers).
    """
    return records.distinct()


def message_text(value="value") -> Column:
    """The record value as UTF-8 text, invalid sequences replaced, nothing trimmed."""
    return decode_utf8(value)


def message_lines(records: DataFrame) -> DataFrame:
    """Records to text lines, dropping the message key: (topic, partition, offset, line)."""
    return once_per_record(records.select(*RECORD_KEY, message_text("value").alias("line")))


def agent_events_from_records(records: DataFrame) -> DataFrame:
    """View message records as log-agent events: empty headers, the value as body."""
    return records.select(
        *RECORD_KEY,
        F.create_map().cast("map<string,string>").alias("headers"),
        F.col("value").alias("body"),
    )


def decode_body(body="body") -> Column:
    """Agent event body to text: UTF-8 with replacement, control characters and spaces trimmed at both ends."""
    return strip_control(decode_utf8(body))
