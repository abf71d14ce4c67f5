"""Queries without a SQL restatement, checked against plain-Python readings of the stored tables."""

import json
import re
from collections import Counter

import pyarrow.parquet as pq
from logtide.plans import telemetry as TM

_INT = re.compile(r"[+-]?[0-9]+\Z")


def _strict(text, bits):
    if text is None or not _INT.match(text):
        return None
    v = int(text)
    return v if -(1 << (bits - 1)) <= v < (1 << (bits - 1)) else None


def _json_long(v):
    if isinstance(v, bool):
        return None
    if isinstance(v, int):
        return v if -(1 << 63) <= v < (1 << 63) else None
    if isinstance(v, str):
        return _strict(v, 64)
    return None


def _json_str(v):
    return v if isinstance(v, str) else None


def test_parse_json_messages_matches_python_json(spark, tables_dir):
    records = {}
    for r in pq.read_table(f"{tables_dir}/app_messages.parquet").to_pylist():
        records[(r["topic"], r["partition"], r["offset"])] = r["value"]
    want = Counter()
    for key, value in records.items():
        if value is None:
            continue
        try:
            obj = json.loads(value.decode("utf-8", "replace"))
        except ValueError:
            continue
        if not isinstance(obj, dict) or _json_long(obj.get("time")) is None:
            continue
        data = obj.get("data")
        items = None
        if isinstance(data, list):
            items = tuple(
                (_json_long(e.get("isNewUser")), _json_str(e.get("package_id")), _json_str(e.get("package_name")),
                 _json_long(e.get("check_times")), _json_long(e.get("flows"))) if isinstance(e, dict) else (None,) * 5
                for e in data
            )
        want[key + (_json_long(obj.get("userId")), _json_str(obj.get("ActiveApp")), _json_long(obj.get("time")), items)] += 1
    got = Counter(
        (r[0], r[1], r[2], r[3], r[4], r[5], None if r[6] is None else tuple(tuple(x) for x in r[6]))
        for r in TM.parse_json_messages_from_tables(spark, tables_dir).collect()
    )
    assert got == want
