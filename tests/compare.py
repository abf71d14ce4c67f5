"""Row-multiset comparison of a Spark result with a DuckDB statement."""

from collections import Counter
from datetime import datetime


def _norm(v):
    if v is None:
        return None
    if isinstance(v, (bytes, bytearray, memoryview)):
        return bytes(v)
    if isinstance(v, dict):
        return tuple(_norm(x) for x in v.values())
    if hasattr(v, "asDict"):
        return tuple(_norm(x) for x in v)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, datetime) and v.tzinfo is not None:
        return v.replace(tzinfo=None)
    return v


def rows_of(records):
    return Counter(tuple(_norm(x) for x in r) for r in records)


def assert_same_rows(spark_df, duck, sql):
    cols = spark_df.columns
    quoted = ", ".join(f'"{c}"' for c in cols)
    got = rows_of(tuple(r) for r in spark_df.collect())
    want = rows_of(duck.execute(f"SELECT {quoted} FROM ({sql})").fetchall())
    missing = list((want - got).items())[:3]
    extra = list((got - want).items())[:3]
    assert got == want, f"missing {missing}; unexpected {extra}"
