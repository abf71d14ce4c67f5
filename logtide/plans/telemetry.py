"""App telemetry: JSON messages to daily per-package counters.

A message value is a JSON object ``{"userId", "ActiveApp", "time" (epoch
ms), "data": [{"isNewUser", "package_id", "package_name", "check_times",
"flows"}]}``.  Numbers may arrive quoted.  The schema is declared, not
inferred: each field is read by exact name and checked for its JSON type, so
a quoted number is accepted where a number is expected and a number is not
mistaken for a name.  Values that are not usable objects are rejected, never
failing the job.  Of a repeated field the last one counts.

Counters are keyed ``yyyyMMdd_<package_id>``: ``period`` and ``online`` count
items, ``new_user`` sums ``isNewUser`` and ``flow`` sums ``flows`` (nulls as 0).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from logtide.functions.numbers import strict_long
from logtide.functions.text import decode_utf8
from logtide.functions.times import millis_to_day, millis_to_second
from logtide.operators.evaluate import compute_once
from logtide.plans.clickstream import VALUE_TEXT_SQL
from logtide.schemas import APP_MEASURES, RECORD_KEY
from logtide.session import read_table, table_path
from logtide.sources.messages import once_per_record, read_record_files

_INTEGER_TYPES = ["TINYINT", "SMALLINT", "INT", "BIGINT"]

#: What the parser must find after a message; no message contains it.
JSON_END = "end-of-message-5f0c1d7e"
#: JSON field names of a message and of one usage item.
MESSAGE_FIELDS = {"user_id": "userId", "active_app": "ActiveApp", "time_ms": "time", "items": "data"}
ITEM_FIELDS = {
    "is_new_user": ("isNewUser", "long"),
    "package_id": ("package_id", "string"),
    "package_name": ("package_name", "string"),
    "check_times": ("check_times", "long"),
    "flows": ("flows", "long"),
}


def _whole_json(text: Column) -> Column:
    """The one JSON value that ``text`` consists of, or null.

    The parser stops after the first value.  Put into an array before a known
    last element, a value with anything after it no longer gives that array.
    """
    both = F.try_parse_json(F.concat(F.lit("["), text, F.lit(f',"{JSON_END}"]')))
    return F.when(F.try_variant_get(both, "$[1]", "string") == JSON_END, F.try_variant_get(both, "$[0]", "variant"))


def _field(v: Column, name: str) -> Column:
    return F.try_variant_get(v, f"$['{name}']", "variant")


def _as_long(field: Column) -> Column:
    """A JSON integer, or a JSON string holding an optionally signed 64-bit decimal; else null."""
    kind = F.schema_of_variant(field)
    return F.when(kind.isin(_INTEGER_TYPES), F.try_variant_get(field, "$", "bigint")).when(
        kind == "STRING", strict_long(F.try_variant_get(field, "$", "string"))
    )


def _as_string(field: Column) -> Column:
    """A JSON string; anything else is null."""
    return F.when(F.schema_of_variant(field) == "STRING", F.try_variant_get(field, "$", "string"))


def _typed(field: Column, kind: str) -> Column:
    return _as_long(field) if kind == "long" else _as_string(field)


def parse_app_records(records: DataFrame) -> DataFrame:
    """Parse each record's value (narrow): record key, ``raw``, typed fields and ``reason`` (null when valid).

    Each stage names its result, so every value is parsed once per row.
    Spark rejects JSON objects with a repeated field unless the session allows
    them, so this turns ``spark.sql.variant.allowDuplicateKeys`` on.
    """
    records.sparkSession.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    staged = records.select(*RECORD_KEY, F.col("value").alias("raw"), _whole_json(decode_utf8("value")).alias("_json"))
    v = F.col("_json")
    staged = staged.select(
        *RECORD_KEY,
        "raw",
        F.schema_of_variant(v).startswith("OBJECT").alias("_is_object"),
        _field(v, "userId").alias("_user"),
        _field(v, "ActiveApp").alias("_app"),
        _field(v, "time").alias("_time"),
        _field(v, "data").alias("_data"),
    )
    data = F.col("_data")
    items = F.when(
        F.schema_of_variant(data).startswith("ARRAY"),
        F.transform(
            F.try_variant_get(data, "$", "array<variant>"),
            lambda e: F.struct(*[_typed(_field(e, name), kind).alias(out) for out, (name, kind) in ITEM_FIELDS.items()]),
        ),
    )
    typed = staged.select(
        *RECORD_KEY,
        "raw",
        "_is_object",
        _as_long(F.col("_user")).alias("user_id"),
        _as_string(F.col("_app")).alias("active_app"),
        _as_long(F.col("_time")).alias("time_ms"),
        items.alias("items"),
    )
    reason = (
        F.when(F.col("raw").isNull(), "null")
        .when(F.col("_is_object").isNull() | ~F.col("_is_object"), "json")
        .when(F.col("time_ms").isNull(), "time")
    )
    parsed = typed.select(*RECORD_KEY, "raw", "user_id", "active_app", "time_ms", "items", reason.alias("reason"))
    return compute_once(parsed, passthrough=RECORD_KEY)


def valid_messages(parsed: DataFrame) -> DataFrame:
    """Valid messages: record key, user_id, active_app, time_ms, items."""
    return parsed.where(F.col("reason").isNull()).select(*RECORD_KEY, "user_id", "active_app", "time_ms", "items")


def rejected_messages(parsed: DataFrame) -> DataFrame:
    """Messages that are not usable JSON objects: record key, raw bytes and reason."""
    return parsed.where(F.col("reason").isNotNull()).select(*RECORD_KEY, "raw", "reason")


def flatten_items(messages: DataFrame) -> DataFrame:
    """One row per usage item with its 0-based ``item_index`` and the message's user and time."""
    return messages.select(
        *RECORD_KEY, "user_id", "time_ms", "active_app", F.posexplode("items").alias("item_index", "item")
    ).select(*RECORD_KEY, "item_index", "user_id", "time_ms", "active_app", "item.*")


def metric_rows(items: DataFrame, zone: str = "UTC") -> DataFrame:
    """Each item (with a package) as a daily counter increment keyed ``yyyyMMdd_<package_id>``."""
    return items.where(F.col("package_id").isNotNull()).select(
        *RECORD_KEY,
        "item_index",
        F.concat(millis_to_day("time_ms", zone), F.lit("_"), F.col("package_id")).alias("key"),
        F.lit(1).cast("bigint").alias("period"),
        F.coalesce("is_new_user", F.lit(0)).cast("bigint").alias("new_user"),
        F.lit(1).cast("bigint").alias("online"),
        F.coalesce("flows", F.lit(0)).cast("bigint").alias("flow"),
    )


def realtime_rows(items: DataFrame, zone: str = "UTC") -> DataFrame:
    """Each item (with a package) as a per-second traffic row, not aggregated."""
    return items.where(F.col("package_id").isNotNull()).select(
        *RECORD_KEY,
        "item_index",
        F.concat(millis_to_second("time_ms", zone), F.lit("_"), F.col("package_id")).alias("second_package"),
        F.coalesce("flows", F.lit(0)).cast("bigint").alias("flow"),
        F.lit(1).cast("bigint").alias("active_time"),
    )


def sum_metrics(rows: DataFrame, keys=("key",)) -> DataFrame:
    """Sum the four measures per key (nulls count 0)."""
    return rows.groupBy(*keys).agg(*[F.sum(F.coalesce(F.col(m), F.lit(0))).cast("bigint").alias(m) for m in APP_MEASURES])


def daily_metrics(items: DataFrame, zone: str = "UTC") -> DataFrame:
    """Daily counters per package: (day, package_id, key, period, new_user, online, flow)."""
    rows = items.where(F.col("package_id").isNotNull()).select(
        millis_to_day("time_ms", zone).alias("day"),
        "package_id",
        F.coalesce("is_new_user", F.lit(0)).alias("new_user"),
        F.coalesce("flows", F.lit(0)).alias("flow"),
    )
    return rows.groupBy("day", "package_id").agg(
        F.count(F.lit(1)).alias("period"),
        F.sum("new_user").cast("bigint").alias("new_user"),
        F.count(F.lit(1)).alias("online"),
        F.sum("flow").cast("bigint").alias("flow"),
    ).select("day", "package_id", F.concat_ws("_", "day", "package_id").alias("key"), *APP_MEASURES)


def stored_counters(stored: DataFrame) -> DataFrame:
    """A stored counter table (key, period, newUser, online, flow) in the job's column names."""
    return stored.select("key", "period", F.col("newUser").alias("new_user"), "online", "flow")


def accumulate(new: DataFrame, old: DataFrame) -> DataFrame:
    """Merge counters by key, adding measures; a missing row or null cell counts 0.

    A union followed by one grouped sum: one shuffle, combined map-side, so a
    hot key cannot pile up in one task, and merging in parts equals merging at once.
    """
    cols = ["key", *APP_MEASURES]
    return sum_metrics(new.select(*cols).unionByName(old.select(*cols)))


def upsert_by_key(old: DataFrame, new: DataFrame, key: str = "key") -> DataFrame:
    """Rows of ``new`` plus the rows of ``old`` whose key ``new`` lacks (replace, not add).

    One grouping over both, so ``new`` is computed once.
    """
    cols = [c for c in new.columns if c != key]
    row = F.struct(*cols).alias("row")
    both = old.select(key, F.lit(0).alias("from_new"), row).union(new.select(key, F.lit(1), row))
    return both.groupBy(key).agg(F.max_by("row", "from_new").alias("row")).select(key, "row.*").select(*new.columns)


# ---------------------------------------------------------------- stored-table jobs


def _parsed(spark: SparkSession, tables_dir: str) -> DataFrame:
    return parse_app_records(read_record_files(spark, table_path(tables_dir, "app_messages")))


def parse_json_messages_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Valid telemetry messages with typed fields."""
    return once_per_record(valid_messages(_parsed(spark, tables_dir)))


def app_message_rejects_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Telemetry messages that are not usable JSON objects."""
    return once_per_record(rejected_messages(_parsed(spark, tables_dir)))


def _items_once(spark: SparkSession, tables_dir: str) -> DataFrame:
    return flatten_items(valid_messages(_parsed(spark, tables_dir)))


def flatten_app_events_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per usage item of every valid message."""
    return once_per_record(_items_once(spark, tables_dir))


def app_metric_rows_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each usage item as a daily per-package counter increment."""
    return once_per_record(metric_rows(_items_once(spark, tables_dir)))


def app_realtime_rows_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each usage item as a per-second, per-package traffic row."""
    return once_per_record(realtime_rows(_items_once(spark, tables_dir)))


def daily_app_metrics_of(items: DataFrame, zone: str = "UTC") -> DataFrame:
    """Daily counters of items, each (record, item) counted once."""
    narrow = items.where(F.col("package_id").isNotNull()).select(
        *RECORD_KEY, "item_index", "time_ms", "package_id", "is_new_user", "flows"
    )
    return daily_metrics(once_per_record(narrow), zone)


def daily_app_metrics_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily counters per app package over all telemetry messages."""
    return daily_app_metrics_of(_items_once(spark, tables_dir))


def accumulate_totals_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The stored counter table with the new daily counters added."""
    new = daily_app_metrics_from_tables(spark, tables_dir)
    old = stored_counters(read_table(spark, tables_dir, "app_totals"))
    return accumulate(new, old)


#: How the stored app counter table maps to typed columns: output column -> (stored column, type).
APP_TOTALS_MAPPING = {
    "col0": ("key", "string"),
    "col1": ("period", "bigint"),
    "col2": ("newUser", "bigint"),
    "col3": ("online", "bigint"),
    "col4": ("flow", "bigint"),
}


def keyed_table_scan_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The stored app counter table read through its column mapping."""
    from logtide.operators.tables import scan_mapped

    return scan_mapped(read_table(spark, tables_dir, "app_totals"), APP_TOTALS_MAPPING)


def mapped_counters(mapped: DataFrame) -> DataFrame:
    """Counters from a mapped scan (col0..col4) in the job's column names."""
    return mapped.select(
        F.col("col0").alias("key"),
        F.col("col1").alias("period"),
        F.col("col2").alias("new_user"),
        F.col("col3").alias("online"),
        F.col("col4").alias("flow"),
    )


def keyed_upsert_sink_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the daily counters into a new version of the stored table (existing keys replaced); read it back."""
    from logtide.operators.tables import VersionedTable
    from logtide.session import new_run_dir

    stored_path = table_path(tables_dir, "app_totals")
    table = VersionedTable(spark, new_run_dir(spark, "app_source"), base_path=stored_path)
    old = stored_counters(table.read())
    new = daily_app_metrics_from_tables(spark, tables_dir).select("key", *APP_MEASURES)
    table.write(upsert_by_key(old, new))
    return table.read()


def table_overwrite_sink_from_tables(spark: SparkSession, tables_dir: str, name: str = "app_daily_counters") -> DataFrame:
    """Replace a named table's contents with the daily counters; read it back by name."""
    from logtide.operators.tables import overwrite_named_table
    from logtide.session import new_run_dir

    rows = daily_app_metrics_from_tables(spark, tables_dir).select("key", *APP_MEASURES)
    return overwrite_named_table(rows, name, new_run_dir(spark, name))


def parse_app_json_lines(lines: DataFrame, value: str = "value") -> DataFrame:
    """Parse telemetry JSON text lines (one message per line) like message records.

    Each line gets a record key of its file path, 0 and its line key
    (``line_no``), so the rest of the plan is the same as for topic records.
    """
    records = lines.select(
        F.col("file_name").alias("topic"),
        F.lit(0).alias("partition"),
        F.col("line_no").cast("bigint").alias("offset"),
        F.col(value).cast("binary").alias("value"),
    )
    return parse_app_records(records)


def merge_app_totals(spark: SparkSession, json_root: str, stored_path: str, out_root: str) -> DataFrame:
    """Batch merge: telemetry JSON files into the stored keyed counter table, written once.

    Reads the stored table through :data:`APP_TOTALS_MAPPING`, computes the
    daily counters of the JSON files, adds them by key and writes the merged
    table as a new version; the stored table stays readable throughout.
    Unparsable messages are set aside.  Returns the written table.
    """
    from logtide.operators.tables import VersionedTable, scan_mapped

    # One scan: each line is keyed by its file and a row id, unique per line.
    lines = (
        spark.read.option("recursiveFileLookup", "true")
        .text(json_root)
        .select(F.col("_metadata.file_path").alias("file_name"), F.monotonically_increasing_id().alias("line_no"), "value")
    )
    parsed = parse_app_json_lines(lines)
    new = daily_app_metrics_of(flatten_items(valid_messages(parsed)))
    table = VersionedTable(spark, out_root, base_path=stored_path)
    old = mapped_counters(scan_mapped(table.read(), APP_TOTALS_MAPPING))
    table.write(accumulate(new, old))
    return table.read()


def realtime_traffic(rows: DataFrame) -> DataFrame:
    """Per-second traffic per package: (second_package, flow, active_time) summed over items."""
    return rows.groupBy("second_package").agg(
        F.sum("flow").cast("bigint").alias("flow"), F.sum("active_time").cast("bigint").alias("active_time")
    )


def app_realtime_traffic_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Traffic and active items per second and package over all telemetry messages."""
    return realtime_traffic(app_realtime_rows_from_tables(spark, tables_dir))


# ---------------------------------------------------------------- DuckDB checks
#
# The statements below restate the telemetry rules in DuckDB SQL over the
# stored tables, with DuckDB's own JSON reader and type tests.



def _json_long(path: str) -> str:
    e = f"json_extract_string(js, '{path}')"
    return (
        f"CASE WHEN json_type(js, '{path}') IN ('BIGINT', 'UBIGINT') THEN TRY_CAST({e} AS BIGINT) "
        f"WHEN json_type(js, '{path}') = 'VARCHAR' AND regexp_full_match({e}, '[+-]?[0-9]+') THEN TRY_CAST({e} AS BIGINT) END"
    )


def _json_string(path: str) -> str:
    return f"CASE WHEN json_type(js, '{path}') = 'VARCHAR' THEN json_extract_string(js, '{path}') END"


#: Valid telemetry messages, each record once, with typed fields.
APP_MESSAGES_SQL = f"""
WITH rec AS (SELECT DISTINCT ON (topic, "partition", "offset") topic, "partition", "offset", value FROM app_messages),
j AS (SELECT *, CASE WHEN json_valid({VALUE_TEXT_SQL}) THEN CAST({VALUE_TEXT_SQL} AS JSON) END AS js FROM rec WHERE value IS NOT NULL)
SELECT topic, "partition", "offset", {_json_long('$.userId')} AS user_id, {_json_string('$.ActiveApp')} AS active_app,
  {_json_long('$.time')} AS time_ms, CASE WHEN json_type(js, '$.data') = 'ARRAY' THEN json_extract(js, '$.data') END AS data
FROM j WHERE json_type(js) = 'OBJECT' AND ({_json_long('$.time')}) IS NOT NULL
"""

#: One row per usage item of every valid message.
APP_ITEMS_SQL = f"""
WITH m AS ({APP_MESSAGES_SQL}),
e AS (
  SELECT m.*, CAST(i AS INTEGER) AS item_index, json_extract(data, '$[' || i || ']') AS js
  FROM m, LATERAL (SELECT unnest(range(0, CAST(json_array_length(data) AS BIGINT))) AS i)
  WHERE data IS NOT NULL
)
SELECT topic, "partition", "offset", item_index, user_id, time_ms, active_app,
  {_json_long('$.isNewUser')} AS is_new_user, {_json_string('$.package_id')} AS package_id,
  {_json_string('$.package_name')} AS package_name, {_json_long('$.check_times')} AS check_times,
  {_json_long('$.flows')} AS flows
FROM e
"""

#: Daily counter increments of every item with a package.
APP_METRIC_ROWS_SQL = f"""
SELECT topic, "partition", "offset", item_index,
  strftime(make_timestamp(time_ms * 1000), '%Y%m%d') || '_' || package_id AS key,
  CAST(1 AS BIGINT) AS period, coalesce(is_new_user, 0) AS new_user, CAST(1 AS BIGINT) AS online, coalesce(flows, 0) AS flow
FROM ({APP_ITEMS_SQL}) WHERE package_id IS NOT NULL
"""

#: Per-second traffic rows of every item with a package.
APP_REALTIME_ROWS_SQL = f"""
SELECT topic, "partition", "offset", item_index,
  strftime(make_timestamp(time_ms * 1000), '%Y%m%d%H%M%S') || '_' || package_id AS second_package,
  coalesce(flows, 0) AS flow, CAST(1 AS BIGINT) AS active_time
FROM ({APP_ITEMS_SQL}) WHERE package_id IS NOT NULL
"""

#: Daily counters per package.
DAILY_APP_METRICS_SQL = f"""
SELECT strftime(make_timestamp(time_ms * 1000), '%Y%m%d') AS day, package_id,
  strftime(make_timestamp(time_ms * 1000), '%Y%m%d') || '_' || package_id AS key,
  count(*) AS period, CAST(sum(coalesce(is_new_user, 0)) AS BIGINT) AS new_user, count(*) AS online,
  CAST(sum(coalesce(flows, 0)) AS BIGINT) AS flow
FROM ({APP_ITEMS_SQL}) WHERE package_id IS NOT NULL GROUP BY 1, 2
"""

#: The stored counters with the daily counters added by key.
ACCUMULATE_TOTALS_SQL = f"""
SELECT key, CAST(sum(coalesce(period, 0)) AS BIGINT) AS period, CAST(sum(coalesce(new_user, 0)) AS BIGINT) AS new_user,
  CAST(sum(coalesce(online, 0)) AS BIGINT) AS online, CAST(sum(coalesce(flow, 0)) AS BIGINT) AS flow
FROM (
  SELECT key, period, new_user, online, flow FROM ({DAILY_APP_METRICS_SQL})
  UNION ALL SELECT key, period, newUser, online, flow FROM app_totals
) GROUP BY key
"""

#: The stored counter table through its column mapping.
KEYED_TABLE_SCAN_SQL = "SELECT key AS col0, period AS col1, newUser AS col2, online AS col3, flow AS col4 FROM app_totals"

#: The stored counters with daily counters written over them by key (replace, not add).
KEYED_UPSERT_SQL = f"""
SELECT key, period, new_user, online, flow FROM ({DAILY_APP_METRICS_SQL})
UNION ALL
SELECT key, period, newUser AS new_user, online, flow FROM app_totals
WHERE key NOT IN (SELECT key FROM ({DAILY_APP_METRICS_SQL}))
"""

#: The daily counters as a keyed table.
APP_COUNTERS_SQL = f"SELECT key, period, new_user, online, flow FROM ({DAILY_APP_METRICS_SQL})"


def infer_message_schema(records: DataFrame) -> DataFrame:
    """Discover the JSON schema of message values (opt-in; jobs read with a declared schema).

    Returns one row: the merged schema of every value that parses, as text.
    Structs read ``OBJECT<...>`` and fractions ``DECIMAL``, in the notation of
    Spark's semi-structured values.
    """
    return records.select(F.try_parse_json(decode_utf8("value")).alias("v")).select(F.schema_of_variant_agg("v").alias("schema"))


def app_message_schema_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The inferred JSON schema of all telemetry messages."""
    return infer_message_schema(read_record_files(spark, table_path(tables_dir, "app_messages")))

#: Per-second traffic per package.
APP_REALTIME_TRAFFIC_SQL = f"""
SELECT second_package, CAST(sum(flow) AS BIGINT) AS flow, CAST(sum(active_time) AS BIGINT) AS active_time
FROM ({APP_REALTIME_ROWS_SQL}) GROUP BY second_package
"""
