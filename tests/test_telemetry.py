"""Telemetry parsing and counters: hand-made messages with odd values, laws, and DuckDB checks."""

import datetime as dt
import json

import pytest
from pyspark.sql import functions as F

from logtide.plans import telemetry as TM
from logtide.schemas import MESSAGE_RECORD
from tests.compare import assert_same_rows

T0 = dt.datetime(2024, 3, 1, 12, 0, 0)
DAY_MS = 1709294400000  # 2024-03-01 12:00:00 UTC


def _records(spark, values):
    rows = [(None, None if v is None else bytearray(v.encode() if isinstance(v, str) else v), "app-events", 0, i, T0, 0) for i, v in enumerate(values)]
    return spark.createDataFrame(rows, MESSAGE_RECORD)


def _msg(items, time=DAY_MS, **extra):
    return json.dumps({"userId": 7, "ActiveApp": "game", "time": time, "data": items, **extra}, ensure_ascii=False)


def test_parse_accepts_quoted_numbers_and_rejects_non_objects(spark):
    # Messages made up for the test, including deliberately broken JSON.
    values = [
        _msg([{"isNewUser": "1", "package_id": "p1", "package_name": "Zoë \"q\" \\", "check_times": 2, "flows": "123"}], time=str(DAY_MS)),
        _msg([{"isNewUser": 0, "package_id": 5, "flows": None}]),
        _msg(None),
        '{"userId": 1, "time": 1.5}',
        "not json",
        "",
        "[{}]",
        "{}",
        None,
    ]
    parsed = TM.parse_app_records(_records(spark, values))
    reasons = {r["offset"]: r["reason"] for r in TM.rejected_messages(parsed).collect()}
    assert reasons == {3: "time", 4: "json", 5: "json", 6: "json", 7: "time", 8: "null"}
    items = {(r["offset"], r["item_index"]): r for r in TM.flatten_items(TM.valid_messages(parsed)).collect()}
    first = items[(0, 0)]
    assert (first["is_new_user"], first["package_name"], first["flows"], first["time_ms"]) == (1, 'Zoë "q" \\', 123, DAY_MS)
    assert items[(1, 0)]["package_id"] is None
    assert set(items) == {(0, 0), (1, 0)}


def test_daily_metrics_small_case(spark):
    values = [_msg([{"isNewUser": 1, "package_id": "p", "flows": 100}, {"isNewUser": 0, "package_id": "p", "flows": 50}])]
    items = TM.flatten_items(TM.valid_messages(TM.parse_app_records(_records(spark, values))))
    row = TM.daily_metrics(items).collect()[0]
    assert (row["key"], row["period"], row["new_user"], row["online"], row["flow"]) == ("20240301_p", 2, 1, 2, 150)


def test_accumulate_small_case_and_null_cells(spark):
    new = spark.createDataFrame([("a", 1, None, 1, 1), ("b", 2, 2, 2, 2)], "key string, period long, new_user long, online long, flow long")
    old = spark.createDataFrame([("b", 5, None, 5, 5), ("c", 7, 7, None, 7)], "key string, period long, new_user long, online long, flow long")
    got = {r["key"]: tuple(r)[1:] for r in TM.accumulate(new, old).collect()}
    assert got == {"a": (1, 0, 1, 1), "b": (7, 2, 7, 7), "c": (7, 7, 0, 7)}


def test_merging_two_halves_equals_merging_all(spark, tables_dir):
    items = TM.flatten_items(TM.valid_messages(TM._parsed(spark, tables_dir)))
    old = TM.stored_counters(spark.read.parquet(f"{tables_dir}/app_totals.parquet"))
    first = items.where(F.col("offset") % 2 == 0)
    second = items.where(F.col("offset") % 2 == 1)
    cols = ["key", "period", "new_user", "online", "flow"]
    stepwise = TM.accumulate(TM.daily_app_metrics_of(second).select(*cols), TM.accumulate(TM.daily_app_metrics_of(first).select(*cols), old))
    at_once = TM.accumulate(TM.daily_app_metrics_of(items).select(*cols), old)
    assert sorted(map(tuple, stepwise.collect())) == sorted(map(tuple, at_once.collect()))


@pytest.mark.parametrize(
    "query, sql",
    [
        (TM.flatten_app_events_from_tables, TM.APP_ITEMS_SQL),
        (TM.app_metric_rows_from_tables, TM.APP_METRIC_ROWS_SQL),
        (TM.app_realtime_rows_from_tables, TM.APP_REALTIME_ROWS_SQL),
        (TM.daily_app_metrics_from_tables, TM.DAILY_APP_METRICS_SQL),
        (TM.accumulate_totals_from_tables, TM.ACCUMULATE_TOTALS_SQL),
        (TM.keyed_table_scan_from_tables, TM.KEYED_TABLE_SCAN_SQL),
        (TM.keyed_upsert_sink_from_tables, TM.KEYED_UPSERT_SQL),
        (TM.table_overwrite_sink_from_tables, TM.APP_COUNTERS_SQL),
        (TM.app_realtime_traffic_from_tables, TM.APP_REALTIME_TRAFFIC_SQL),
    ],
)
def test_stored_tables_match_duckdb(spark, duck, tables_dir, query, sql):
    assert_same_rows(query(spark, tables_dir), duck, sql)


def test_overwrite_twice_gives_same_table(spark, tables_dir):
    first = sorted(map(tuple, TM.table_overwrite_sink_from_tables(spark, tables_dir, name="twice").collect()))
    second = sorted(map(tuple, TM.table_overwrite_sink_from_tables(spark, tables_dir, name="twice").collect()))
    assert first == second
