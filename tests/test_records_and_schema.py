"""All-types records, binding to a record type, console output and schema discovery."""

import datetime as dt
import os
import time
from pathlib import Path

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from logtide.functions.records import format_records
from logtide.operators.schema import conform
from logtide.operators.tables import stored
from logtide.plans.telemetry import infer_message_schema
from logtide.schemas import MESSAGE_RECORD, PERSON
from logtide.streaming.runner import AVAILABLE_NOW
from logtide.streaming.sinks import console_sink


def test_format_records_wraps_narrow_types(spark):
    ids = spark.createDataFrame([(0,), (7,), (130,), (40000,), (2**31 + 5,)], "i long")
    got = {r["col5"]: r for r in format_records(ids, "i", "t").collect()}
    assert tuple(got[7]) == ("row007", False, 7.0, 7.0, 7, 7, 7, "String7: t", 7)
    assert got[0]["col0"] == "row000" and got[0]["col1"] is True
    assert got[130]["col8"] == -126
    assert got[40000]["col6"] == -25536 and got[40000]["col0"] == "row40000"
    assert got[2**31 + 5]["col4"] == -(2**31) + 5


def test_conform_binds_by_name_and_reports_missing(spark):
    df = spark.createDataFrame([("7", "Ann", "30", "x")], "age string, name string, id string, extra string")
    assert conform(df, PERSON).collect()[0].asDict() == {"id": 30, "name": "Ann", "age": 7}
    with pytest.raises(ValueError, match="missing required columns: age"):
        conform(df.drop("age"), PERSON)


def test_console_sink_prints_rows(spark, scratch):
    schema = T.StructType([T.StructField("value", T.StringType())])
    spark.createDataFrame([("hello console",), ("again",)], schema).write.parquet(f"{scratch}/in")
    stream = spark.readStream.schema(schema).parquet(f"{scratch}/in")
    query = console_sink(stream, f"{scratch}/cp", AVAILABLE_NOW)
    progress = query.recentProgress
    assert sum(p["numInputRows"] for p in progress) == 2
    assert "Console" in progress[-1]["sink"]["description"]


def test_infer_message_schema(spark):
    t0 = dt.datetime(2024, 3, 1)
    rows = [(None, bytearray(b'{"time": 1, "data": [{"flows": 2}]}'), "t", 0, 0, t0, 0), (None, bytearray(b"not json"), "t", 0, 1, t0, 0)]
    schema = infer_message_schema(spark.createDataFrame(rows, MESSAGE_RECORD)).collect()[0]["schema"]
    assert schema.startswith("OBJECT<") and "time: BIGINT" in schema and "flows: BIGINT" in schema


def test_stored_rows_leave_no_shuffle_files(spark):
    """Once the rows are stored, the shuffles that made them take no disk space."""
    folder = Path(os.environ.get("SPARK_LOCAL_DIRS") or spark.sparkContext.getConf().get("spark.local.dir", "/tmp"))
    counts = spark.range(10_000).groupBy((F.col("id") % 100).alias("k")).count()

    def left_by(write) -> set[Path]:
        before = set(folder.glob("blockmgr-*/*/shuffle_*.data"))
        write()
        for _ in range(50):
            left = set(folder.glob("blockmgr-*/*/shuffle_*.data")) - before
            if not left:
                break
            time.sleep(0.1)
        return left

    assert left_by(lambda: counts.write.format("noop").mode("overwrite").save())
    assert not left_by(lambda: stored(counts, "counts"))
