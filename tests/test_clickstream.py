"""Click-log queries: hand-made records with odd lines, and the stored tables against DuckDB."""

import datetime as dt

import pytest

from logtide.plans import clickstream as C
from logtide.plans.click_archive import clickstream_backfill_from_tables
from logtide.schemas import MESSAGE_RECORD
from logtide.sources.messages import once_per_record
from tests.compare import assert_same_rows

T0 = dt.datetime(2024, 3, 1, 12, 0, 0)


def _records(spark, lines):
    rows = [(None, None if v is None else bytearray(v), "course-access", 0, i, T0, 0) for i, v in enumerate(lines)]
    return spark.createDataFrame(rows, MESSAGE_RECORD)


# Access-log lines made up for the test, several deliberately malformed or corrupted.
LINES = [
    b"10.0.0.1\t2024-03-01 10:00:00\tGET class/146.html HTTP/1.1\t200\thttp://www.find.example/web?q=x",
    b"10.0.0.2\t2024-03-01 10:00:01\tGET class/146.html HTTP/1.1\t404\t-",
    b"  10.0.0.3\t2024-03-02 00:00:00\tPOST classic/7.html HTTP/1.0\t200\thttp://h:80/x\r\n",
    b"10.0.0.4\t2024-03-01 10:00:00\tGET /class/1.html HTTP/1.1\t200\t-",
    b"10.0.0.5\t2024-3-5 7:00:00\tGET class/1.html HTTP/1.1\t200\t-",
    b"10.0.0.6\t2024-03-01 25:00:00\tGET class/1.html HTTP/1.1\t200\t-",
    b"10.0.0.7\t2024-03-01 10:00:00\tGET\t200\t-",
    b"10.0.0.8\t2024-03-01 10:00:00\tGET class/x.html HTTP/1.1\t200\t-",
    b"10.0.0.9\t2024-03-01 10:00:00\tGET class/1.html HTTP/1.1\tOK\t-",
    b"10.0.0.10 2024-03-01 10:00:00 GET class/1.html HTTP/1.1 200 -",
    b"",
    None,
    b"10.0.0.11\t2024-03\xff\xfe-01 10:00:00\tGET class/1.html HTTP/1.1\t200\t-",
    b"10.0.0.12\t2024-03-01 10:00:00\tGET class/0.html HTTP/1.1\t200\thttp://h.example/",
]


def test_clean_and_rejects_partition_every_record(spark):
    parsed = C.parse_click_records(_records(spark, LINES))
    clean = {r["offset"]: r for r in C.clean_clicks(parsed).collect()}
    rejects = {r["offset"]: r["reason"] for r in C.rejected_records(parsed).collect()}
    assert set(clean) | set(rejects) == set(range(len(LINES)))
    assert not set(clean) & set(rejects)
    assert rejects == {4: "time", 5: "time", 6: "request", 7: "course", 8: "status", 9: "fields", 10: "fields", 11: "null", 12: "time"}
    assert clean[0]["time"] == "20240301100000" and clean[0]["course_id"] == 146 and clean[0]["status_code"] == 200
    assert clean[2]["ip"] == "10.0.0.3" and clean[2]["course_id"] == 7 and clean[2]["referer"] == "http://h:80/x"
    assert clean[3]["course_id"] == 0 and clean[13]["course_id"] == 0


def test_daily_counts_keep_404_and_count_late_clicks_on_their_day(spark):
    parsed = C.parse_click_records(_records(spark, LINES))
    keys = C.click_keys(parsed)
    course, search = C.daily_counters(keys)
    got = {(r["day_course"], r["click_count"]) for r in course.collect()}
    assert got == {("20240301_146", 2), ("20240302_7", 1)}
    hosts = {(r["day_search_course"], r["click_count"]) for r in search.collect()}
    assert hosts == {("20240301_www.find.example-146", 1), ("20240302_h:80-7", 1)}


def test_replayed_records_count_once(spark):
    records = _records(spark, LINES[:2])
    doubled = records.unionByName(records)
    course, _ = C.daily_counters(once_per_record(C.click_keys(C.parse_click_records(doubled))))
    assert {r["click_count"] for r in course.collect()} == {2}


@pytest.mark.parametrize(
    "name, query, sql",
    [
        ("clean", C.clean_click_log_from_tables, C.CLEAN_CLICK_LOG_SQL),
        ("rejects", C.click_log_rejects_from_tables, C.CLICK_LOG_REJECTS_SQL),
        ("hosts", C.referer_host_from_tables, C.REFERER_HOST_SQL),
        ("referred", C.referred_clicks_from_tables, C.REFERRED_CLICKS_SQL),
        ("daily", C.daily_course_clicks_from_tables, C.DAILY_COURSE_CLICKS_SQL),
        ("search", C.daily_search_clicks_from_tables, C.DAILY_SEARCH_CLICKS_SQL),
        ("millis", C.time_to_millis_from_tables, C.TIME_TO_MILLIS_SQL),
        ("lookup", C.counter_lookup_from_tables, C.COUNTER_LOOKUP_SQL),
        ("backfill", clickstream_backfill_from_tables, C.DAILY_COURSE_CLICKS_SQL),
        ("rejects-by-reason", C.click_rejects_by_reason_from_tables, C.CLICK_REJECTS_BY_REASON_SQL),
        ("urls", C.course_id_from_url_from_tables, C.COURSE_ID_FROM_URL_SQL),
        ("lines", C.message_value_from_tables, C.MESSAGE_VALUE_SQL),
        ("bodies", C.decode_body_from_tables, C.DECODE_BODY_SQL),
        ("status", C.course_status_clicks_from_tables, C.COURSE_STATUS_CLICKS_SQL),
        ("hourly", C.click_hourly_profile_from_tables, C.CLICK_HOURLY_PROFILE_SQL),
        ("ranking", C.referer_host_ranking_from_tables, C.REFERER_HOST_RANKING_SQL),
    ],
)
def test_stored_tables_match_duckdb(spark, duck, tables_dir, name, query, sql):
    assert_same_rows(query(spark, tables_dir), duck, sql)


def test_course_id_flags_malformed_urls(spark, tables_dir):
    df = C.course_id_from_url_from_tables(spark, tables_dir)
    bad = df.where("malformed").select("course_id").distinct().collect()
    assert [r[0] for r in bad] in ([None], [])
    assert df.where("NOT malformed AND course_id IS NULL").count() == 0


def test_daily_counts_plan_stays_in_the_jvm(spark, tables_dir):
    plan = C.daily_course_clicks_from_tables(spark, tables_dir)._jdf.queryExecution().executedPlan().toString()
    assert "Python" not in plan
    assert "PushedFilters" in plan or "FileScan" in plan or "Scan" in plan
