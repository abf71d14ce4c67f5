"""Streaming jobs: replay safety, restarts, publish cadence, and stream-equals-batch on built inputs."""

import datetime as dt
import glob
import json
import os

import pandas as pd
from pyspark import TaskContext
from pyspark.sql import types as T

from logtide.operators import counters
from logtide.operators.counters import BatchDeltaStore, lookup_counters
from logtide.operators.tables import VersionedTable
from logtide.plans import clickstream as C
from logtide.schemas import MESSAGE_RECORD
from logtide.sources.messages import stream_record_files
from logtide.streaming.clickstream import ClickCounterStores, click_counter_handler, distinct_records, run_click_counters
from logtide.streaming.records import run_record_counts
from logtide.streaming.runner import AVAILABLE_NOW
from logtide.streaming.telemetry import AppCounterStores, app_counter_handler

LINES = T.StructType([T.StructField("value", T.StringType()), T.StructField("arrived", T.TimestampType())])
T0 = dt.datetime(2024, 3, 13, 20, 0, 0)


def test_counter_store_replay_and_absent_keys(spark, scratch):
    schema = T.StructType([T.StructField("k", T.StringType()), T.StructField("n", T.LongType())])
    store = BatchDeltaStore(spark, f"{scratch}/store", schema, ["k"], ["n"]).create()
    store.write(spark.createDataFrame([("k", 16)], schema), 0)
    store.write(spark.createDataFrame([("k", 16)], schema), 0)
    store.write(spark.createDataFrame([("k", 1)], schema), 1)
    keys = spark.createDataFrame([("k",), ("missing",)], "key string")
    got = {r["key"]: r["n"] for r in lookup_counters(keys, "key", store.totals(), "k", "n").collect()}
    assert got == {"k": 17, "missing": 0}


def test_a_delta_in_few_files_is_made_by_all_tasks(spark, scratch):
    def task(rows):
        for _ in rows:
            pass
        yield pd.DataFrame({"task": [TaskContext.get().partitionId()]})

    store = BatchDeltaStore(spark, f"{scratch}/store", T.StructType([T.StructField("task", T.LongType())]), ["task"], [], files=2).create()
    store.write(spark.range(0, 80, 1, 8).mapInPandas(task, "task long"), 0)
    assert sorted(r["task"] for r in store.deltas().collect()) == list(range(8))
    assert len(glob.glob(f"{scratch}/store/span=0/batch_id=0/*.parquet")) <= 2


def test_streams_keep_state_on_disk_unless_the_session_names_a_store(spark, scratch):
    provider = "spark.sql.streaming.stateStore.providerClass"
    row = (None, b"x", "t", 0, 1, T0, 0)
    spark.createDataFrame([row, row], MESSAGE_RECORD).coalesce(1).write.parquet(f"{scratch}/in")

    def kinds(job):
        counts = run_record_counts(stream_record_files(spark, f"{scratch}/in"), f"{scratch}/{job}", AVAILABLE_NOW).result()
        assert [r["record_count"] for r in counts.collect()] == [1]
        return {os.path.splitext(f)[1] for f in glob.glob(f"{scratch}/{job}/checkpoint/state/0/*/*")}

    assert ".zip" in kinds("default") and spark.conf.get(provider, None) is None
    spark.conf.set(provider, "org.apache.spark.sql.execution.streaming.state.HDFSBackedStateStoreProvider")
    try:
        assert ".delta" in kinds("named")
    finally:
        spark.conf.unset(provider)


def test_counting_records_drops_the_messages_first(spark, scratch, monkeypatch):
    row = (None, b"a message made up for this test", "t", 0, 7, T0, 0)
    spark.createDataFrame([row, row], MESSAGE_RECORD).coalesce(1).write.parquet(f"{scratch}/in")
    searched = []

    def distinct(records, dedupe):
        searched.append(set(records.columns))
        return distinct_records(records, dedupe)

    monkeypatch.setattr("logtide.streaming.records.distinct_records", distinct)
    counts = run_record_counts(stream_record_files(spark, f"{scratch}/in"), f"{scratch}/job", AVAILABLE_NOW).result()
    assert [r["record_count"] for r in counts.collect()] == [1]
    assert searched == [{"topic", "partition", "offset", "timestamp"}]


def test_counting_clicks_searches_copies_by_key_and_message_alone(spark, scratch, monkeypatch):
    line = "10.0.0.1\t2024-03-13 20:00:00\tGET class/5.html HTTP/1.1\t200\t-"  # made up for this test
    rows = [(b"agent", line.encode(), "t", 0, 7, T0, 0), (None, line.encode(), "t", 0, 7, T0, 1), (b"agent", None, "t", 0, 8, T0, 0)]
    spark.createDataFrame(rows, MESSAGE_RECORD).coalesce(1).write.parquet(f"{scratch}/in")
    searched = []

    def distinct(records, dedupe):
        searched.append(set(records.columns))
        return distinct_records(records, dedupe)

    monkeypatch.setattr("logtide.streaming.clickstream.distinct_records", distinct)
    stores = run_click_counters(stream_record_files(spark, f"{scratch}/in"), f"{scratch}/job", AVAILABLE_NOW)
    assert [tuple(r) for r in stores.course_table().collect()] == [("20240313", 5, "20240313_5", 1)]
    assert [(r["offset"], r["raw"], r["reason"]) for r in stores.rejected().collect()] == [(8, None, "null")]
    assert searched == [{"topic", "partition", "offset", "value"}]


def _land(spark, rows, folder):
    spark.createDataFrame(rows, LINES).coalesce(1).write.mode("append").parquet(folder)


def test_running_totals_keep_few_versions(spark, scratch):
    table = VersionedTable(spark, f"{scratch}/totals", keep=2)
    for n in range(4):
        table.write(spark.createDataFrame([(n,)], "n int"))
    assert table.read().collect()[0]["n"] == 3
    assert sorted(f for f in os.listdir(f"{scratch}/totals") if f.startswith("v=")) == ["v=3", "v=4"]


def _click_records(spark, n_days=3):
    """Access-log records made up for the test, with one replayed copy and one junk line."""
    rows = []
    for i in range(60):
        day = 1 + i % n_days
        line = f"10.0.0.{i}\t2024-03-0{day} 10:00:{i % 60:02d}\tGET class/{100 + i % 4}.html HTTP/1.1\t200\thttp://h{i % 2}.example/x"
        rows.append((None, bytearray(line.encode()), "course-access", i % 3, i, T0 + dt.timedelta(seconds=i), 0))
    rows.append(rows[5])  # a replayed fetch of one record
    rows.append((None, bytearray(b"junk"), "course-access", 0, 999, T0, 0))
    return spark.createDataFrame(rows, MESSAGE_RECORD)


def test_click_stream_equals_batch_across_restart_and_replay(spark, scratch):
    records = _click_records(spark)
    landing, job = f"{scratch}/in", f"{scratch}/job"
    records.where("offset < 30").write.mode("append").parquet(landing)
    run_click_counters(stream_record_files(spark, landing, 1), job, AVAILABLE_NOW)
    records.where("offset >= 30").repartition(3).write.mode("append").parquet(landing)
    stores = run_click_counters(stream_record_files(spark, landing, 1), job, AVAILABLE_NOW)
    clicks = C.once_per_record(C.course_clicks(C.clean_clicks(C.parse_click_records(records))))
    batch = C.count_course_clicks(clicks.select("topic", "partition", "offset", "time", "course_id"))
    assert sorted(map(tuple, stores.course_table().collect())) == sorted(map(tuple, batch.collect()))
    assert stores.rejected().count() == 1
    counts = stores.record_counts().collect()
    assert len(counts) >= 2 and sum(r["record_count"] for r in counts) == 61


def test_replayed_batch_replaces_its_delta(spark, scratch):
    records = _click_records(spark)
    stores = ClickCounterStores(spark, f"{scratch}/job").create()
    handle = click_counter_handler(stores, report=lambda _: None)
    handle(records.where("offset < 30"), 7)
    once = sorted(map(tuple, stores.course_table().collect()))
    handle(records.where("offset < 30"), 7)
    assert sorted(map(tuple, stores.course_table().collect())) == once


def test_publish_cadence_counts_non_empty_batches(spark, scratch):
    stores = AppCounterStores(spark, f"{scratch}/job").create()
    handle = app_counter_handler(stores, publish_every=10, report=lambda _: None)
    ms = 1709294400000
    for b in range(21):
        if b == 6:
            # a restart: a fresh handler must continue the count from the stored log
            handle = app_counter_handler(stores, publish_every=10, report=lambda _: None)
        value = json.dumps({"userId": 1, "time": ms, "data": [{"isNewUser": 0, "package_id": "p", "flows": 1}]})
        batch = spark.createDataFrame([(None, bytearray(value.encode()), "app-events", 0, b, T0, 0)], MESSAGE_RECORD)
        handle(batch, b)
    log = spark.read.json(os.path.join(stores.job_dir, "published", "_log")).orderBy("version").collect()
    assert [r["up_to_batch"] for r in log] == [0, 10, 20]
    periods = [spark.read.parquet(f"{stores.job_dir}/published/v={r['version']}").collect()[0]["period"] for r in log]
    assert periods == [1, 11, 21]


def test_compacted_totals_equal_summed_deltas(spark, scratch):
    schema = T.StructType([T.StructField("k", T.StringType()), T.StructField("n", T.LongType())])
    store = BatchDeltaStore(spark, f"{scratch}/store", schema, ["k"], ["n"]).create()
    for b in range(6):
        store.write(spark.createDataFrame([("a", 1), (f"k{b % 2}", b)], schema), b)
        if b in (2, 4):
            store.compact(b)
    store.write(spark.createDataFrame([("a", 5)], schema), 4)  # a replay after compaction of a later batch is not read twice
    got = {r["k"]: r["n"] for r in store.totals().collect()}
    assert got["a"] == 6 and got["k0"] == 0 + 2 + 4 and got["k1"] == 1 + 3 + 5


def test_readers_list_only_folders_after_the_snapshot(spark, scratch, monkeypatch):
    monkeypatch.setattr(counters, "SPAN", 3)
    schema = T.StructType([T.StructField("k", T.StringType()), T.StructField("n", T.LongType())])
    store = BatchDeltaStore(spark, f"{scratch}/store", schema, ["k"], ["n"], files=2).create()
    for b in range(8):
        store.write(spark.range(100).selectExpr("'a' AS k", "id AS n").repartition(9), b)
    assert len([f for f in os.listdir(f"{scratch}/store/span=0/batch_id=1") if f.endswith(".parquet")]) == 2
    store.compact(4)
    assert {f.split("span=")[1][0] for f in store.deltas(after_batch=5).inputFiles()} == {"2"}
    assert store.totals().collect()[0]["n"] == 8 * 4950 and store.deltas(after_batch=99).count() == 0


def test_late_clicks_count_and_each_record_counts_once(spark, scratch):
    records = _click_records(spark)
    landing = f"{scratch}/in"
    line = b"10.0.0.9\t2024-03-01 09:00:00\tGET class/100.html HTTP/1.1\t200\t-"
    late = spark.createDataFrame([(None, bytearray(line), "course-access", 1, 1000, T0 - dt.timedelta(days=9), 0)], MESSAGE_RECORD)
    for landed in (records, late.union(records.limit(5))):
        landed.coalesce(1).write.mode("append").parquet(landing)
        stores = run_click_counters(stream_record_files(spark, landing, 1), f"{scratch}/job", AVAILABLE_NOW)
    records = records.union(late)
    clicks = C.once_per_record(C.course_clicks(C.clean_clicks(C.parse_click_records(records))))
    batch = C.count_course_clicks(clicks.select("topic", "partition", "offset", "time", "course_id"))
    assert sorted(map(tuple, stores.course_table().collect())) == sorted(map(tuple, batch.collect()))
