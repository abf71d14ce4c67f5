"""Exact duplicates and shared lines against SQL over the stored tables and against small made-up rows."""

import hashlib

import pytest

from logtide.llm.exact_dedup import EXACT_DUPLICATES_SQL, exact_duplicates, exact_duplicates_from_tables
from logtide.llm.line_dedup import SHARED_LINES_SQL, drop_shared_lines, shared_lines_from_tables
from tests.compare import assert_same_rows


def test_exact_duplicates_match_sql(spark, duck, tables_dir):
    assert_same_rows(exact_duplicates_from_tables(spark, tables_dir), duck, EXACT_DUPLICATES_SQL)


def test_shared_lines_match_sql(spark, duck, tables_dir):
    assert_same_rows(shared_lines_from_tables(spark, tables_dir), duck, SHARED_LINES_SQL)


@pytest.mark.parametrize("support", [0.001, 0.4])
def test_frequent_and_rare_groups_agree(spark, support):
    texts = ["a  b", "a\tb", None, "", " ", "a b", "c", "c", "A b"] + ["a b"] * 20
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, _sha string")
    got = {r["doc_id"]: (r["keep_id"], r["group_size"], r["kept"]) for r in exact_duplicates(docs, support=support).collect()}
    assert len(got) == len(texts)
    assert got[0] == (0, 23, True) and got[5] == (0, 23, False) and got[28] == (0, 23, False)
    assert got[2] == (2, 2, True) and got[3] == (2, 2, False) and got[4] == (4, 1, True)
    assert got[7] == (6, 2, False) and got[8] == (8, 1, True)


def test_exact_duplicates_without_rows_or_ids(spark):
    schema = "doc_id long, text string"
    assert exact_duplicates(spark.createDataFrame([], schema)).count() == 0
    got = exact_duplicates(spark.createDataFrame([(None, "x"), (4, "x"), (None, "y")], schema)).collect()
    assert sorted((r["text_sha256"] == hashlib.sha256(b"x").hexdigest(), r["kept"]) for r in got) == [(False, True), (True, False), (True, True)]


def test_shared_lines_keep_their_first_document(spark):
    rows = [
        (3, "Shared line here\nown words of three\n\nshort", "s"),
        (1, "  shared LINE here\t\nown words of one\nshort", "s"),
        (2, "shared line here\nshared line here", "s"),
        (4, None, None),
        (5, "only here, twice\nonly here, twice", "s"),
        (None, "shared line here", "s"),
        (3, "Shared line here\nown words of three\n\nshort", "s"),
    ]
    docs = spark.createDataFrame(rows, "doc_id long, text string, n_lines string")
    got = sorted((str(r["doc_id"]), r["text"], r["n_lines"], r["n_dropped"]) for r in drop_shared_lines(docs).collect())
    assert got == sorted([
        ("3", "own words of three\n\nshort", 4, 1),
        ("3", "own words of three\n\nshort", 4, 1),
        ("1", "  shared LINE here\t\nown words of one\nshort", 3, 0),
        ("2", "", 2, 2),
        ("4", "", 1, 0),
        ("5", "only here, twice\nonly here, twice", 2, 0),
        ("None", "shared line here", 1, 0),
    ])
    assert drop_shared_lines(docs.limit(0)).count() == 0
