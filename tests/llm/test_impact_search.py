"""Exact nearest vectors against comparing every query with every row."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from logtide.llm import impact_search
from logtide.llm.impact_search import NEAREST_VECTORS_SQL, best_of_block, nearest_vectors, nearest_vectors_from_tables, possible_members, posting_segments
from tests.compare import assert_same_rows


def brute_force(rows, k=5):
    """All scores of every query, sorted."""
    scaled = [(i, own, [int(np.floor(256 * x)) for x in v]) for i, (own, v) in enumerate(rows) if own is not None and v and all(x is not None and np.isfinite(x) for x in v)]
    found = []
    for i, own, q in scaled:
        if own % 50 == 0:
            best = sorted((-sum(a * b for a, b in zip(q, v, strict=True)), other) for j, other, v in scaled if j != i and len(v) == len(q))[:k]
            found += [(own, rank, other, -score) for rank, (score, other) in enumerate(best, 1)]
    return sorted(found)


@pytest.mark.parametrize("block", [4096, 40])
def test_equals_brute_force(spark, monkeypatch, block):
    monkeypatch.setattr(impact_search, "INDEXED", block)
    monkeypatch.setattr(impact_search, "SENT", 3)
    rng = np.random.default_rng(3)
    rows = [(i, rng.normal(0, 0.2, 6).round(2).tolist()) for i in range(400)]
    rows += [(500 + i, rows[50][1]) for i in range(150)]  # equal scores
    rows += [(50, rows[7][1]), (50, rows[50][1]), (None, rows[1][1]), (1000, None), (1050, []), (1100, [0.1, None, 0.0, 0.0, 0.0, 0.0]), (1150, [float("nan")] * 6), (1200, [float("inf")] * 6)]
    rows += [(1250, [0.0] * 6), (1300, [1.0, 2.0]), (1301, [3.0, -1.0]), (1350, [5.0]), (1400, [900.0, 0.0, 0.0, 0.0, 0.0, -2.0])]
    vectors = spark.createDataFrame([(*r, "x") for r in rows], "vec_id long, embedding array<double>, score string").repartition(3)
    found = nearest_vectors(vectors, F.col("vec_id") % 50 == 0).select("query_id", "rank", "vec_id", "score").collect()
    assert sorted(map(tuple, found)) == brute_force(rows)


def test_stored_vectors_equal_sql(spark, duck, tables_dir):
    assert_same_rows(nearest_vectors_from_tables(spark, tables_dir), duck, NEAREST_VECTORS_SQL)


def test_text_ids_and_no_rows(spark):
    vectors = spark.createDataFrame([("a", [1.0]), ("b", [2.0])], "vec_id string, embedding array<float>")
    assert list(map(tuple, nearest_vectors(vectors, F.lit(True)).orderBy("query_id").collect())) == [("a", 1, "b", 256 * 512), ("b", 1, "a", 256 * 512)]
    assert nearest_vectors(vectors.where("false"), F.lit(True)).collect() == []


def test_reading_stops_before_the_end_on_proof():
    values = np.random.default_rng(0).integers(-400, 400, (2000, 32))
    values[:5] = 0
    values[:5, 3] = 40_000  # five rows that no other can reach
    query = np.zeros((1, 32), np.int64)
    query[0, 3] = 100
    index = list(posting_segments(values))
    may, read = possible_members(index, np.sqrt((values.astype(float) ** 2).sum(axis=1)), query, np.array([-1]), 5)
    assert np.flatnonzero(may).tolist() == [0, 1, 2, 3, 4] and read < len(index)
    _, rows, scores = best_of_block(values, query, np.array([-1]), 5)
    assert rows.tolist() == [0, 1, 2, 3, 4] and (scores == 4_000_000).all()
