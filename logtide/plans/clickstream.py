"""Click logs: parse access-log records, count clicks per day and course, and per referring host.

A record's value is one access-log line with five tab-separated fields:
client ip, event time ``yyyy-MM-dd HH:mm:ss``, request (``GET class/146.html
HTTP/1.1``), status and referer.  Parsing is one narrow projection; lines that
fail a check go to a rejects table with the reason, never failing the job.
Counting keys on the event day written in the line, so late records add to
their own day.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from logtide.functions.clicks import course_id_from_url, referer_host, search_term
from logtide.functions.numbers import strict_int
from logtide.functions.text import decode_utf8, split_keep_inner, strip_control
from logtide.functions.times import compact_from_text, local_to_epoch_millis, parse_event_time
from logtide.operators.evaluate import compute_once
from logtide.schemas import RECORD_KEY
from logtide.session import table_path
from logtide.sources.messages import once_per_record, read_record_files

CLICK_COLUMNS = ["ip", "time", "course_id", "status_code", "referer"]

#: Reject reasons, in the order the checks run; a record gets the first that fails.
REJECT_REASONS = ["null", "fields", "time", "request", "course", "status"]


def parse_click_records(records: DataFrame, *, url_prefix: str = "class", keep=()) -> DataFrame:
    """Parse every record's line; one output row per input row (narrow, no shuffle).

    Columns: the record key, ``raw`` (the value bytes), the parsed click
    fields, ``event_time`` (wall clock) and ``reason`` (null when the line is
    valid).  Each stage names its result, so every regular expression runs
    once per row.  Columns named in ``keep`` are carried through unchanged.
    """
    keep = list(keep)
    line = records.select(*RECORD_KEY, *keep, F.col("value").alias("raw"), strip_control(decode_utf8("value")).alias("_line"))
    fielded = line.select(*RECORD_KEY, *keep, "raw", split_keep_inner(F.col("_line"), "\t").alias("_fields"))
    fields = F.col("_fields")
    typed = fielded.select(
        *RECORD_KEY,
        *keep,
        "raw",
        F.size(fields).alias("_n_fields"),
        F.get(fields, 0).alias("ip"),
        F.get(fields, 1).alias("_time_text"),
        F.get(fields, 2).alias("_request"),
        strict_int(F.get(fields, 3)).alias("status_code"),
        F.get(fields, 4).alias("referer"),
    )
    typed = typed.select(
        "*",
        parse_event_time(F.col("_time_text")).alias("event_time"),
        split_keep_inner(F.col("_request"), " ").alias("_tokens"),
    )
    typed = typed.select("*", F.get(F.col("_tokens"), 1).alias("_url"))
    typed = typed.select("*", course_id_from_url(F.col("_url"), url_prefix).alias("course_id"))
    reason = (
        F.when(F.col("raw").isNull(), "null")
        .when(F.col("_n_fields") < 5, "fields")
        .when(F.col("event_time").isNull(), "time")
        .when(F.size("_tokens") < 2, "request")
        .when(F.col("course_id").isNull(), "course")
        .when(F.col("status_code").isNull(), "status")
    )
    parsed = typed.select(
        *RECORD_KEY,
        *keep,
        "raw",
        "event_time",
        "ip",
        compact_from_text(F.col("_time_text")).alias("time"),
        "course_id",
        "status_code",
        "referer",
        reason.alias("reason"),
    )
    return compute_once(parsed, passthrough=[*RECORD_KEY, *keep])


def clean_clicks(parsed: DataFrame) -> DataFrame:
    """Valid records as typed clicks: record key, ip, time (``yyyyMMddHHmmss``), course_id, status_code, referer."""
    return parsed.where(F.col("reason").isNull()).select(*RECORD_KEY, *CLICK_COLUMNS)


def rejected_records(parsed: DataFrame) -> DataFrame:
    """Invalid records: record key, the value bytes unchanged and the first failed check."""
    return parsed.where(F.col("reason").isNotNull()).select(*RECORD_KEY, "raw", "reason")


def course_clicks(clicks: DataFrame) -> DataFrame:
    """Clicks that name a course (course_id not 0); the HTTP status is not filtered."""
    return clicks.where(F.col("course_id") != 0)


def with_host(clicks: DataFrame) -> DataFrame:
    """Add the referring host of each click (``""`` when it has none)."""
    return clicks.withColumn("host", referer_host("referer"))


def referred_clicks(clicks: DataFrame) -> DataFrame:
    """Course clicks that came from a referring host: record key, host, course_id, time."""
    return with_host(course_clicks(clicks)).where(F.col("host") != "").select(*RECORD_KEY, "host", "course_id", "time")


def click_day(time_col="time"):
    """Event day ``yyyyMMdd`` of a compact click time."""
    return F.substring(F.col(time_col), 1, 8)


def count_course_clicks(clicks: DataFrame) -> DataFrame:
    """Clicks per (day, course_id) with the ``day_course`` row key."""
    return (
        clicks.groupBy(click_day().alias("day"), "course_id")
        .agg(F.count(F.lit(1)).alias("click_count"))
        .select("day", "course_id", F.concat_ws("_", "day", F.col("course_id").cast("string")).alias("day_course"), "click_count")
    )


def count_search_clicks(referred: DataFrame) -> DataFrame:
    """Clicks per (day, host, course_id) with the ``day_search_course`` row key."""
    return (
        referred.groupBy(click_day().alias("day"), "host", "course_id")
        .agg(F.count(F.lit(1)).alias("click_count"))
        .select(
            "day",
            "host",
            "course_id",
            F.concat(F.col("day"), F.lit("_"), F.col("host"), F.lit("-"), F.col("course_id").cast("string")).alias("day_search_course"),
            "click_count",
        )
    )


def click_keys(parsed: DataFrame) -> DataFrame:
    """The narrow rows both counters need: record key, day, course_id, host (valid course clicks only)."""
    return with_host(course_clicks(clean_clicks(parsed))).select(*RECORD_KEY, click_day().alias("day"), "course_id", "host", "time")


def daily_counters(keys: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Course and search counters from de-duplicated click keys."""
    course = count_course_clicks(keys)
    search = count_search_clicks(keys.where(F.col("host") != ""))
    return course, search


# ---------------------------------------------------------------- stored-table jobs


def _records(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_record_files(spark, table_path(tables_dir, "access_messages"))


def clean_click_log_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed clean clicks, one per distinct record (rejects: :func:`click_log_rejects_from_tables`)."""
    return once_per_record(clean_clicks(parse_click_records(_records(spark, tables_dir))))


def click_log_rejects_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quarantined records with their raw bytes and the first failed check."""
    return once_per_record(rejected_records(parse_click_records(_records(spark, tables_dir))))


def course_clicks_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clean clicks naming a course, whatever their status."""
    return once_per_record(course_clicks(clean_clicks(parse_click_records(_records(spark, tables_dir)))))


def referer_host_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each clean click's referer with its referring host."""
    clicks = clean_clicks(parse_click_records(_records(spark, tables_dir)))
    return once_per_record(with_host(clicks).select(*RECORD_KEY, "referer", "host"))


def referred_clicks_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Course clicks with a referring host: host, course and time."""
    return once_per_record(referred_clicks(clean_clicks(parse_click_records(_records(spark, tables_dir)))))


def daily_course_clicks_of(records: DataFrame) -> DataFrame:
    """Clicks per event day and course of message records, each record once.

    Over an archive bucketed by record key (see
    :func:`logtide.sources.messages.archive_records`) the de-duplication needs
    no shuffle; only the map-side combined counts are exchanged.
    """
    clicks = course_clicks(clean_clicks(parse_click_records(records)))
    return count_course_clicks(once_per_record(clicks.select(*RECORD_KEY, "time", "course_id")))


def daily_course_clicks_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clicks per event day and course over the whole click log."""
    return daily_course_clicks_of(_records(spark, tables_dir))


def daily_search_clicks_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clicks per event day, referring host and course."""
    referred = referred_clicks(clean_clicks(parse_click_records(_records(spark, tables_dir))))
    return count_search_clicks(once_per_record(referred))


def course_id_from_url_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The course number of each record's request URL, with a flag for URLs that do not parse."""
    line = strip_control(decode_utf8("value"))
    staged = _records(spark, tables_dir).select(*RECORD_KEY, split_keep_inner(line, "\t").alias("_fields"))
    staged = staged.where(F.size("_fields") >= 3).select(
        *RECORD_KEY, split_keep_inner(F.get(F.col("_fields"), 2), " ").alias("_tokens")
    )
    url = F.get(F.col("_tokens"), 1)
    course = course_id_from_url(url)
    out = staged.where(F.size("_tokens") >= 2).select(
        *RECORD_KEY, url.alias("url"), course.alias("course_id"), course.isNull().alias("malformed")
    )
    return once_per_record(out)


def time_to_millis_from_tables(spark: SparkSession, tables_dir: str, zone: str = "UTC") -> DataFrame:
    """Each clean click's event time as epoch milliseconds (read in ``zone``) and as compact text."""
    parsed = parse_click_records(_records(spark, tables_dir))
    valid = parsed.where(F.col("reason").isNull())
    return once_per_record(
        valid.select(*RECORD_KEY, local_to_epoch_millis("event_time", zone).alias("millis"), F.col("time").alias("compact"))
    )


def message_value_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Click-log records as text lines, the message key dropped."""
    from logtide.sources.messages import message_lines

    return message_lines(_records(spark, tables_dir))


def decode_body_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Click-log records seen as agent events, bodies decoded and edge-trimmed."""
    from logtide.sources.messages import agent_events_from_records, decode_body

    events = agent_events_from_records(_records(spark, tables_dir))
    return once_per_record(events.select(*RECORD_KEY, decode_body("body").alias("text")))


def search_terms(clicks: DataFrame, names=("query", "wd", "q")) -> DataFrame:
    """Clicks per (course_id, term) of referred course clicks: what visitors had searched for.

    ``names`` are the query parameters that hold a search term; clicks without one are left out.
    """
    found = with_host(course_clicks(clicks)).where(F.col("host") != "").select("course_id", search_term("referer", names).alias("term"))
    return found.where(F.col("term") != "").groupBy("course_id", "term").agg(F.count(F.lit(1)).alias("click_count"))


def course_search_terms_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which search terms brought visitors to each course, over the whole click log."""
    clicks = clean_clicks(parse_click_records(_records(spark, tables_dir)))
    return search_terms(once_per_record(clicks.select(*RECORD_KEY, "course_id", "referer")))


def counter_lookup_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Course click counters for every course row key of the cell-write log, 0 when absent."""
    from logtide.operators.counters import lookup_counters
    from logtide.session import read_table

    counters = daily_course_clicks_from_tables(spark, tables_dir)
    keys = read_table(spark, tables_dir, "cell_puts").where(F.col("table_name") == "course_clickcount")
    return lookup_counters(keys, "row_key", counters, "day_course", "click_count")


def rejects_by_reason(rejects: DataFrame, records_time: str = "timestamp") -> DataFrame:
    """Quarantined records per arrival day (record timestamp, UTC) and reason: (day, reason, records)."""
    day = F.date_format(F.to_utc_timestamp(F.col(records_time), F.current_timezone()), "yyyyMMdd")
    return rejects.groupBy(day.alias("day"), "reason").agg(F.count(F.lit(1)).alias("records"))


def click_rejects_by_reason_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many click-log records were quarantined per arrival day and reason, each record once."""
    parsed = parse_click_records(_records(spark, tables_dir), keep=["timestamp"])
    rejected = parsed.where(F.col("reason").isNotNull()).select(*RECORD_KEY, "timestamp", "reason")
    return rejects_by_reason(once_per_record(rejected))


def count_status_clicks(clicks: DataFrame) -> DataFrame:
    """Course clicks per (day, course_id, status class): the class is the hundreds digit as ``2xx`` etc."""
    status_class = F.concat((F.col("status_code") / 100).cast("int").cast("string"), F.lit("xx"))
    return clicks.groupBy(click_day().alias("day"), "course_id", status_class.alias("status_class")).agg(
        F.count(F.lit(1)).alias("click_count")
    )


def course_status_clicks_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily course clicks split by HTTP status class, since course counts include errors."""
    clicks = course_clicks(clean_clicks(parse_click_records(_records(spark, tables_dir))))
    return count_status_clicks(once_per_record(clicks.select(*RECORD_KEY, "time", "course_id", "status_code")))


def click_hourly_profile_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Course clicks per course and hour of day (00–23, event time) over the whole log."""
    clicks = course_clicks(clean_clicks(parse_click_records(_records(spark, tables_dir))))
    keys = once_per_record(clicks.select(*RECORD_KEY, "time", "course_id"))
    return keys.groupBy("course_id", F.substring("time", 9, 2).alias("hour")).agg(F.count(F.lit(1)).alias("click_count"))


def top_referer_hosts(search_counts: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` referring hosts with most course clicks per day: (day, rank, host, click_count).

    Counts are first summed per (day, host), so the ranking window holds one
    row per host of a day, however many clicks a hot host brings.  Ties go to
    the host that sorts first.
    """
    per_host = search_counts.groupBy("day", "host").agg(F.sum("click_count").cast("bigint").alias("click_count"))
    order = Window.partitionBy("day").orderBy(F.col("click_count").desc(), F.col("host"))
    ranked = per_host.withColumn("rank", F.row_number().over(order))
    return ranked.where(F.col("rank") <= k).select("day", F.col("rank").cast("int").alias("rank"), "host", "click_count")


def referer_host_ranking_from_tables(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    """Top referring hosts per event day by course clicks."""
    return top_referer_hosts(daily_search_clicks_from_tables(spark, tables_dir), k)


# ---------------------------------------------------------------- DuckDB checks
#
# The statements below restate the click rules in DuckDB SQL over the stored
# ``access_messages`` table, independently of the Spark parse, so tests can
# compare the two engines row for row.

#: Characters U+0000 to U+0020, trimmed from both ends of a line.
_EDGE_SQL = " || ".join(f"chr({code})" for code in range(0x21))

#: A value as text: strict UTF-8, or, for invalid bytes, the blob's escaped
#: form with control escapes restored and every byte above 0x7F as U+FFFD.
VALUE_TEXT_SQL = "coalesce(try(decode(value)), {restored})".format(
    restored="replace("
    + "".join("replace(" for _ in range(0x20))
    + "regexp_replace(CAST(value AS VARCHAR), '\\\\x[89A-F][0-9A-F]', '�', 'g')"
    + "".join(f", '\\x{code:02X}', chr({code}))" for code in range(0x20))
    + ", '\\x5C', '\\')"
)

#: Every distinct record with its parse: the fields of the clean click and the reject reason.
CLICK_PARSE_SQL = f"""
WITH rec AS (
  SELECT DISTINCT ON (topic, "partition", "offset") topic, "partition", "offset", value FROM access_messages
), line AS (
  SELECT *, trim({VALUE_TEXT_SQL}, {_EDGE_SQL}) AS line FROM rec
), f AS (
  SELECT *, string_split(line, chr(9)) AS fields FROM line
), g AS (
  SELECT *, fields[1] AS ip, fields[2] AS t, fields[4] AS st, fields[5] AS referer,
    CASE WHEN fields[3] IS NULL THEN NULL
         WHEN fields[3] = '' THEN ['']
         WHEN rtrim(fields[3], ' ') = '' THEN []::VARCHAR[]
         ELSE string_split(rtrim(fields[3], ' '), ' ') END AS tokens
  FROM f
), h AS (
  SELECT *, tokens[2] AS url, string_split(tokens[2], '/')[2] AS seg FROM g
), k AS (
  SELECT *,
    CASE WHEN url IS NULL THEN NULL
         WHEN NOT starts_with(url, 'class') THEN 0
         WHEN seg IS NULL OR strpos(seg, '.') = 0 THEN NULL
         WHEN regexp_full_match(regexp_extract(seg, '^(.*)[.][^.]*$', 1), '[+-]?[0-9]+')
           THEN TRY_CAST(regexp_extract(seg, '^(.*)[.][^.]*$', 1) AS INTEGER)
    END AS course_id,
    CASE WHEN regexp_full_match(st, '[+-]?[0-9]+') THEN TRY_CAST(st AS INTEGER) END AS status_code,
    coalesce(regexp_full_match(t, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}} [0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}}')
      AND try_strptime(t, '%Y-%m-%d %H:%M:%S') IS NOT NULL, false) AS time_ok
  FROM h
)
SELECT topic, "partition", "offset", value AS raw, ip, t AS time_text, len(fields) AS n_fields, len(tokens) AS n_tokens, url,
  replace(replace(replace(t, '-', ''), ' ', ''), ':', '') AS time, course_id, status_code, referer,
  CASE WHEN value IS NULL THEN 'null'
       WHEN len(fields) < 5 THEN 'fields'
       WHEN NOT time_ok THEN 'time'
       WHEN len(tokens) < 2 THEN 'request'
       WHEN course_id IS NULL THEN 'course'
       WHEN status_code IS NULL THEN 'status' END AS reason
FROM k
"""

#: Clean clicks (the query :func:`clean_click_log_from_tables`).
CLEAN_CLICK_LOG_SQL = f"""
SELECT topic, "partition", "offset", ip, time, course_id, status_code, referer
FROM ({CLICK_PARSE_SQL}) WHERE reason IS NULL
"""

#: Rejected records with the first failed check.
CLICK_LOG_REJECTS_SQL = f"""
SELECT topic, "partition", "offset", raw, reason FROM ({CLICK_PARSE_SQL}) WHERE reason IS NOT NULL
"""

#: Clean clicks that name a course.
COURSE_CLICKS_SQL = f"SELECT * FROM ({CLEAN_CLICK_LOG_SQL}) WHERE course_id <> 0"

#: The referring host of every clean click, by the slash rule.
REFERER_HOST_SQL = f"""
WITH c AS ({CLEAN_CLICK_LOG_SQL}),
p AS (SELECT *, string_split(regexp_replace(replace(referer, '//', '/'), '/+$', ''), '/') AS parts FROM c)
SELECT topic, "partition", "offset", referer, CASE WHEN len(parts) > 2 THEN parts[2] ELSE '' END AS host FROM p
"""

#: Course clicks with a referring host.
REFERRED_CLICKS_SQL = f"""
SELECT c.topic, c."partition", c."offset", h.host, c.course_id, c.time
FROM ({COURSE_CLICKS_SQL}) c JOIN ({REFERER_HOST_SQL}) h USING (topic, "partition", "offset")
WHERE h.host <> ''
"""

#: Clicks per event day and course.
DAILY_COURSE_CLICKS_SQL = f"""
SELECT substr(time, 1, 8) AS day, course_id, substr(time, 1, 8) || '_' || CAST(course_id AS VARCHAR) AS day_course,
       count(*) AS click_count
FROM ({COURSE_CLICKS_SQL}) GROUP BY 1, 2
"""

#: Clicks per event day, referring host and course.
DAILY_SEARCH_CLICKS_SQL = f"""
SELECT substr(time, 1, 8) AS day, host, course_id,
       substr(time, 1, 8) || '_' || host || '-' || CAST(course_id AS VARCHAR) AS day_search_course, count(*) AS click_count
FROM ({REFERRED_CLICKS_SQL}) GROUP BY 1, 2, 3
"""

#: Epoch milliseconds (UTC) and compact time of every clean click.
TIME_TO_MILLIS_SQL = f"""
SELECT topic, "partition", "offset", epoch_ms(strptime(time_text, '%Y-%m-%d %H:%M:%S')) AS millis, time AS compact
FROM ({CLICK_PARSE_SQL}) WHERE reason IS NULL
"""

#: Course counters looked up for the course row keys of the cell-write log.
COUNTER_LOOKUP_SQL = f"""
SELECT k.row_key, coalesce(d.click_count, 0) AS click_count
FROM (SELECT DISTINCT row_key FROM cell_puts WHERE table_name = 'course_clickcount') k
LEFT JOIN ({DAILY_COURSE_CLICKS_SQL}) d ON d.day_course = k.row_key
"""

#: Records per 5-second interval of the record timestamp, each record once.
RECORD_COUNT_SQL = """
SELECT to_timestamp(floor(epoch("timestamp") / 5) * 5) AS batch_start, count(*) AS record_count
FROM (SELECT DISTINCT ON (topic, "partition", "offset") * FROM access_messages) GROUP BY 1
"""

#: The course number of each request URL (records with three tab fields and two request tokens).
COURSE_ID_FROM_URL_SQL = f"""
SELECT topic, "partition", "offset", url, course_id, course_id IS NULL AS malformed
FROM ({CLICK_PARSE_SQL}) WHERE n_fields >= 3 AND n_tokens >= 2
"""

#: Each record's value as text, nothing trimmed.
MESSAGE_VALUE_SQL = f"""
SELECT topic, "partition", "offset", {VALUE_TEXT_SQL} AS line
FROM (SELECT DISTINCT ON (topic, "partition", "offset") * FROM access_messages)
"""

#: Each record's value as text, control characters and spaces trimmed at both ends.
DECODE_BODY_SQL = f"""
SELECT topic, "partition", "offset", trim({VALUE_TEXT_SQL}, {_EDGE_SQL}) AS text
FROM (SELECT DISTINCT ON (topic, "partition", "offset") * FROM access_messages)
"""

#: Quarantined records per arrival day and reason.
CLICK_REJECTS_BY_REASON_SQL = f"""
SELECT strftime(r."timestamp", '%Y%m%d') AS day, p.reason, count(*) AS records
FROM ({CLICK_PARSE_SQL}) p
JOIN (SELECT DISTINCT ON (topic, "partition", "offset") topic, "partition", "offset", "timestamp" FROM access_messages) r
  USING (topic, "partition", "offset")
WHERE p.reason IS NOT NULL GROUP BY 1, 2
"""

#: Course clicks per day, course and status class (status truncated toward zero to hundreds).
COURSE_STATUS_CLICKS_SQL = f"""
SELECT substr(time, 1, 8) AS day, course_id, CAST(CAST(trunc(status_code / 100) AS INTEGER) AS VARCHAR) || 'xx' AS status_class,
  count(*) AS click_count
FROM ({COURSE_CLICKS_SQL}) GROUP BY 1, 2, 3
"""

#: Course clicks per course and hour of day.
CLICK_HOURLY_PROFILE_SQL = f"""
SELECT course_id, substr(time, 9, 2) AS hour, count(*) AS click_count FROM ({COURSE_CLICKS_SQL}) GROUP BY 1, 2
"""

#: Top 10 referring hosts per day by course clicks, ties to the first host in order.
REFERER_HOST_RANKING_SQL = f"""
WITH h AS (SELECT day, host, CAST(sum(click_count) AS BIGINT) AS click_count FROM ({DAILY_SEARCH_CLICKS_SQL}) GROUP BY 1, 2),
r AS (SELECT *, row_number() OVER (PARTITION BY day ORDER BY click_count DESC, host) AS rank FROM h)
SELECT day, CAST(rank AS INTEGER) AS rank, host, click_count FROM r WHERE rank <= 10
"""

#: Search terms per course. A term with a ``%`` is decoded by rules that this statement leaves to the tests, so it covers those without.
PLAIN_SEARCH_TERMS_SQL = f"""
WITH r AS (
  SELECT c.course_id, string_split(substr(split_part(c.referer, '#', 1), strpos(split_part(c.referer, '#', 1), '?') + 1), '&') AS params
  FROM ({COURSE_CLICKS_SQL}) c JOIN ({REFERER_HOST_SQL}) h USING (topic, "partition", "offset")
  WHERE h.host <> '' AND strpos(split_part(c.referer, '#', 1), '?') > 0
), p AS (SELECT course_id, list_filter(params, lambda x: split_part(x, '=', 1) IN ('query', 'wd', 'q'))[1] AS param FROM r)
SELECT course_id, replace(substr(param, strpos(param, '=') + 1), '+', ' ') AS term, count(*) AS click_count
FROM p WHERE strpos(param, '=') BETWEEN 1 AND len(param) - 1 AND strpos(param, '%') = 0 GROUP BY 1, 2
"""
