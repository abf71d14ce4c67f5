"""Telemetry times beyond four-digit years, and messages with text after their JSON object."""

import datetime as dt

from pyspark.sql import functions as F

from logtide.functions.times import CYCLE_MILLIS, millis_to_day, millis_to_second
from logtide.plans import telemetry as T

SMALLEST, LARGEST, YEAR_12024 = -(2**63), 2**63 - 1, 317_284_300_800_000


def _records(spark, values):
    # Messages made up for these tests.
    rows = [(None, v.encode(), "app-events", 0, i, dt.datetime(2024, 3, 1), 0) for i, v in enumerate(values)]
    return spark.createDataFrame(rows, "key binary, value binary, topic string, partition int, offset long, timestamp timestamp, timestampType int")


def test_days_of_any_long(spark):
    times = spark.createDataFrame([(SMALLEST,), (LARGEST,), (YEAR_12024,), (0,), (None,)], "ms long")
    got = [tuple(r) for r in times.select(millis_to_day("ms"), millis_to_second("ms")).collect()]
    assert got[0] == ("-2922750550516", "-2922750550516164704") and got[1] == ("2922789940817", "2922789940817071255") and got[4] == (None, None)
    assert got[2] == ("120240504", "120240504000000") and got[3] == ("19700101", "19700101000000")


def test_days_repeat_every_four_hundred_years(spark):
    near = [-1, 951_782_400_000, 1_709_164_799_999, 4_107_542_399_999]
    times = spark.createDataFrame([(ms, k) for ms in near for k in (-700_000, -30, 0, 30, 700_000)], "ms long, k long")
    moved = times.select("ms", "k", millis_to_second(F.col("ms") + F.col("k") * CYCLE_MILLIS).alias("far"), millis_to_second("ms").alias("near"))
    moved = moved.union(times.select("ms", "k", millis_to_second(F.col("ms") + F.col("k") * CYCLE_MILLIS, "Asia/Shanghai"), millis_to_second("ms", "Asia/Shanghai")))
    for r in moved.collect():
        assert r["far"][-10:] == r["near"][-10:] and int(r["far"][:-10]) == int(r["near"][:4]) + 400 * r["k"], r


def test_every_item_counts_whatever_its_time(spark):
    item = '"data":[{"isNewUser":1,"package_id":"p1","flows":5}]'
    parsed = T.parse_app_records(_records(spark, [f'{{"time":{t},{item}}}' for t in (SMALLEST, LARGEST, YEAR_12024, 0)]))
    items = T.flatten_items(T.valid_messages(parsed))
    assert {r["key"] for r in T.daily_metrics(items).collect()} == {r["key"] for r in T.metric_rows(items).collect()} == {"-2922750550516_p1", "2922789940817_p1", "120240504_p1", "19700101_p1"}


def test_repeated_fields_are_read_and_the_last_counts(spark):
    values = ['{"time":1,"x":1,"x":2}', '{"time":"no","time":5,"data":[{"package_id":"a","package_id":"b"}]}']
    rows = T.valid_messages(T.parse_app_records(_records(spark, values))).collect()
    assert [(r["time_ms"], r["items"] and r["items"][0]["package_id"]) for r in rows] == [(1, None), (5, "b")]


def test_text_after_the_object_is_rejected(spark):
    good = '{"time":1,"userId":7}'
    values = [good, f" {good}\n", f"{good} junk", f"{good}{good}", f"{good}," + good, good + "}", f"{good}] x", f"[{good}]", ""]
    reasons = {r["offset"]: r["reason"] for r in T.parse_app_records(_records(spark, values)).collect()}
    assert [i for i, reason in sorted(reasons.items()) if reason is None] == [0, 1]
