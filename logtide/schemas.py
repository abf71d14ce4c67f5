"""Declared schemas of the records the jobs read and write.

Streams never infer a schema per batch: every source below is read with one
of these, so a batch with odd values cannot change the column types.
"""

from pyspark.sql import types as T

#: Message-bus record layout, as Spark's Kafka source delivers it.
MESSAGE_RECORD = T.StructType(
    [
        T.StructField("key", T.BinaryType()),
        T.StructField("value", T.BinaryType()),
        T.StructField("topic", T.StringType()),
        T.StructField("partition", T.IntegerType()),
        T.StructField("offset", T.LongType()),
        T.StructField("timestamp", T.TimestampType()),
        T.StructField("timestampType", T.IntegerType()),
    ]
)

#: Columns that name one message record; copies share them.
RECORD_KEY = ["topic", "partition", "offset"]

#: A log-agent event: headers are carried but never read, the body is the payload.
AGENT_EVENT = T.StructType(
    [
        T.StructField("headers", T.MapType(T.StringType(), T.StringType())),
        T.StructField("body", T.BinaryType()),
        T.StructField("received", T.TimestampType()),
    ]
)

#: One app-usage item of a behaviour record.
BEHAVIOR_ITEM = T.StructType(
    [
        T.StructField("activetime", T.LongType()),
        T.StructField("package", T.StringType()),
    ]
)

#: Behaviour records, fields in the order JSON inference gives them (sorted by name).
BEHAVIOR = T.StructType(
    [
        T.StructField("begintime", T.LongType()),
        T.StructField("data", T.ArrayType(BEHAVIOR_ITEM)),
        T.StructField("day", T.StringType()),
        T.StructField("endtime", T.LongType()),
        T.StructField("userId", T.LongType()),
    ]
)

#: One parsed usage item of an app-telemetry message.
APP_ITEM = T.StructType(
    [
        T.StructField("is_new_user", T.LongType()),
        T.StructField("package_id", T.StringType()),
        T.StructField("package_name", T.StringType()),
        T.StructField("check_times", T.LongType()),
        T.StructField("flows", T.LongType()),
    ]
)

#: The person record that people files bind to by column name.
PERSON = T.StructType(
    [
        T.StructField("id", T.IntegerType()),
        T.StructField("name", T.StringType()),
        T.StructField("age", T.IntegerType()),
    ]
)

#: Daily app counters: row key ``yyyyMMdd_<package_id>`` and four additive measures.
APP_COUNTERS = T.StructType(
    [
        T.StructField("key", T.StringType()),
        T.StructField("period", T.LongType()),
        T.StructField("new_user", T.LongType()),
        T.StructField("online", T.LongType()),
        T.StructField("flow", T.LongType()),
    ]
)

APP_MEASURES = ["period", "new_user", "online", "flow"]
