"""The click archive, search terms and the audit of stored counters.

All log lines, addresses and counters are made up for the test.
"""

import datetime as dt
import random
from collections import Counter
from urllib.parse import unquote_to_bytes

from pyspark.sql import functions as F

from logtide.functions.clicks import search_term
from logtide.plans import clickstream as C
from logtide.plans.click_archive import CLEAN_CLICK_ARCHIVE_SQL, ClickArchive, clean_click_archive_from_tables, rebuild_counters
from logtide.plans.counter_audit import COUNTER_STORE_AUDIT_SQL, audit_counters, click_counters, counter_store_audit_from_tables
from logtide.schemas import MESSAGE_RECORD, RECORD_KEY
from tests.compare import assert_same_rows

T0 = dt.datetime(2024, 3, 13, 20, 0, 0)


def _records(spark, numbers):
    """Most clicks are on one day and course; every seventh line is junk."""
    rows = []
    for i in numbers:
        day, course = (1, 112) if i % 3 else (1 + i % 5, i % 4)
        line = "junk" if i % 7 == 0 else f"10.0.0.{i % 9}\t2024-03-0{day} 10:00:{i % 60:02d}\tGET class/{course}.html HTTP/1.1\t200\t{'-' if i % 2 else 'http://h.example/?q=a'}"
        rows.append((None, bytearray(line.encode()), "course-access", i % 3, i, T0, 0))
    return spark.createDataFrame(rows, MESSAGE_RECORD)


def _rows(df):
    return sorted(map(tuple, df.collect()), key=str)


def test_adding_again_in_any_order_and_parts_changes_nothing(spark, scratch):
    everything = _records(spark, range(200))
    whole, parts = ClickArchive(spark, f"{scratch}/whole"), ClickArchive(spark, f"{scratch}/parts")
    whole.add(everything.union(everything.limit(30)))
    for numbers in (range(100, 200), range(0, 120), range(50, 150)):
        parts.add(_records(spark, numbers).orderBy(F.rand(1)))
    assert _rows(whole.clicks()) == _rows(parts.clicks()) and _rows(whole.rejects()) == _rows(parts.rejects())
    assert whole.clicks().count() + whole.rejects().count() == 200
    parsed = C.parse_click_records(everything)
    assert _rows(C.course_clicks(whole.clicks()).select(*RECORD_KEY, *C.CLICK_COLUMNS)) == _rows(C.course_clicks(C.clean_clicks(parsed)))
    assert _rows(whole.rejects()) == _rows(C.rejected_records(parsed))


def test_rebuilding_replaces_only_the_days_present(spark, scratch):
    archive = ClickArchive(spark, f"{scratch}/clicks")
    archive.add(_records(spark, range(200)))
    paths = rebuild_counters(archive.clicks(), scratch)
    before = {name: _rows(spark.read.parquet(path)) for name, path in paths.items()}
    rebuild_counters(archive.clicks().where("day = '20240301'"), scratch)
    assert {name: _rows(spark.read.parquet(path)) for name, path in paths.items()} == before


def _plain_term(referer):
    query = referer.split("#")[0].partition("?")[2]
    for name, _, value in (p.partition("=") for p in query.split("&")):
        if name in ("query", "wd", "q"):
            if any(len(p) < 2 or not all(c in "0123456789abcdefABCDEF" for c in p[:2]) for p in value.split("%")[1:]):
                return value
            try:
                return unquote_to_bytes(value.replace("+", " ")).decode("utf-8")
            except UnicodeDecodeError:
                return value
    return ""


def test_search_terms_are_decoded_strictly(spark):
    draw = random.Random(8)
    values = ["spark+sql", "%E4%BD%A0%e5%a5%bd", "100%", "a%2Bb+c", "%ff+x", "%E4", "%E4x", "%zz", "%-1", "é+%C3%A9", "%EF%BF%BD", "�", "%", "=a=b", "", "%00", "x" * 3000 + "%41" * 900]
    values += ["".join(draw.choices(["%C3", "%A9", "+", "é", "%4", "a", "%41"], k=5)) for _ in range(200)]
    referers = [f"http://h/s?q={v}" for v in values]
    referers += ["-", "", "http://h/", "http://h/?Q=a", "http://h/?x=1&wd=b&q=c", "http://h/?q&wd=b", "http://h/#?q=a", "http://h/?a=1#&q=b", "http://h/?a?q=b&query=z?y", "?q=1&&q=2", "http://h/?q=&wd=b"]
    found = spark.createDataFrame([(r,) for r in referers], "r string").select("r", search_term("r").alias("term")).collect()
    assert [(r["r"], r["term"]) for r in found] == [(r, _plain_term(r)) for r in referers]


def test_search_terms_count_referred_course_clicks(spark):
    clicks = [(112, "http://h/s?q=a+b")] * 40 + [(112, "http://h/s?wd=A"), (0, "http://h/s?q=a"), (5, "q?q=a"), (5, "http://h/s"), (5, "http://h/s?q=")]
    found = C.search_terms(spark.createDataFrame(clicks, "course_id int, referer string")).collect()
    assert Counter({(r["course_id"], r["term"]): r["click_count"] for r in found}) == {(112, "a b"): 40, (112, "A"): 1}


def test_audit_reports_only_differences(spark):
    counted = click_counters(_records(spark, range(200)))
    cells = counted.select("table_name", "row_key", F.lit("info").alias("family"), "qualifier", F.col("recomputed").cast("string").alias("value"), F.lit(1).alias("seq"))
    assert audit_counters(cells, counted).collect() == []
    key = "20240301_112"
    changed = cells.where(F.col("row_key") != key).union(spark.createDataFrame(
        [("course_clickcount", key, "info", "click_count", "", 1), ("course_clickcount", "new", "info", "click_count", "+7", 1), ("course_clickcount", "zero", "info", "click_count", "0", 1),
         ("course_clickcount", "x", "meta", "click_count", "7", 1), ("course_clickcount", "x", "info", "other", "7", 1), ("app_source", "a", "info", "flow", "1.5", 1)], cells.schema))
    lost = counted.where("row_key LIKE '%h.example-112'").select("row_key", "recomputed").collect()
    n = counted.where(F.col("row_key") == key).collect()[0]["recomputed"]
    missing = changed.where("row_key NOT LIKE '%h.example-112'")
    want = {("course_clickcount", key, None, n), ("course_clickcount", "new", 7, 0), ("app_source", "a", None, 0)} | {("course_search_clickcount", r["row_key"], 0, r["recomputed"]) for r in lost}
    assert {(r["table_name"], r["row_key"], r["stored"], r["recomputed"]) for r in audit_counters(missing, counted).collect()} == want and lost


def test_stored_tables_match_duckdb(spark, duck, tables_dir):
    assert_same_rows(clean_click_archive_from_tables(spark, tables_dir), duck, CLEAN_CLICK_ARCHIVE_SQL)
    assert_same_rows(counter_store_audit_from_tables(spark, tables_dir), duck, COUNTER_STORE_AUDIT_SQL)
    duck.execute(f"CREATE OR REPLACE TEMP TABLE plain AS {C.PLAIN_SEARCH_TERMS_SQL}")
    terms = {(r["course_id"], r["term"]): r["click_count"] for r in C.course_search_terms_from_tables(spark, tables_dir).collect()}
    plain = {(course, term): n for course, term, n in duck.execute("SELECT course_id, term, click_count FROM plain").fetchall()}
    # A term may also have been written with percent signs, which adds clicks to it.
    assert plain and all(terms.get(key, 0) >= n for key, n in plain.items())
