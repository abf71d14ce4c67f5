"""Word counts, the blacklist filter, the cell-write log and behaviour records."""

import pytest
from logtide.plans import blacklist as BL
from logtide.plans import cells as CE
from logtide.plans import words as W
from tests.compare import assert_same_rows


def test_blacklist_small_case(spark):
    # Visit lines and names made up for the test.
    lines = spark.createDataFrame(
        [(1, "1,x"), (2, "2,y"), (3, "3,z"), (4, "3,z"), (5, "20240301,"), (6, "20240301;x"), (7, "4, x"), (8, "5,X,extra"), (9, "6,,q")],
        "line_id long, value string",
    )
    blacklist = spark.createDataFrame([("x",), ("y",), ("y",), (None,)], "name string")
    kept, malformed = BL.filter_blacklisted(lines, blacklist)
    assert sorted(r["line_id"] for r in kept.collect()) == [3, 4, 7, 8, 9]
    assert sorted(r["line_id"] for r in malformed.collect()) == [5, 6]


def test_blacklist_join_is_broadcast(spark, tables_dir):
    plan = BL.blacklist_filter_from_tables(spark, tables_dir)._jdf.queryExecution().executedPlan().toString()
    assert "BroadcastHashJoin" in plan or "BroadcastExchange" in plan


def test_word_count_small_case(spark):
    lines = spark.createDataFrame([(1, "a b a"), (2, "b c"), (2, "b c"), (3, ""), (4, "   ")], "line_id long, value string")
    got = {r["word"]: r["count"] for r in W.count_words(W.words_of(W.lines_once(lines))).collect()}
    assert got == {"a": 2, "b": 2, "c": 1, "": 1}


def test_cell_upsert_small_case(spark):
    puts = spark.createDataFrame(
        [(2, "t", "r", "info", "q", "new"), (1, "t", "r", "info", "q", "old"), (3, "t", "r", "info", "other", "")],
        "seq long, table_name string, row_key string, family string, qualifier string, value string",
    )
    got = {r["qualifier"]: (r["value"], r["seq"]) for r in CE.latest_cells(puts).collect()}
    assert got == {"q": ("new", 2), "other": ("", 3)}


@pytest.mark.parametrize(
    "query, sql",
    [
        (W.tokenize_from_tables, W.TOKENIZE_SQL),
        (W.word_count_from_tables, W.WORD_COUNT_SQL),
        (BL.blacklist_filter_from_tables, BL.BLACKLIST_FILTER_SQL),
        (CE.cell_upsert_sink_from_tables, CE.CELL_UPSERT_SQL),
        (CE.course_counter_scan_from_tables, CE.COURSE_COUNTER_SCAN_SQL),
        (CE.first_rows_from_tables, CE.FIRST_ROWS_SQL),
    ],
)
def test_stored_tables_match_duckdb(spark, duck, tables_dir, query, sql):
    assert_same_rows(query(spark, tables_dir), duck, sql)


def test_versioned_table_keeps_old_version_and_retries(spark, scratch):
    from logtide.operators.tables import VersionedTable

    base = f"{scratch}/base"
    spark.createDataFrame([("a", 1)], "key string, n long").write.parquet(base)
    table = VersionedTable(spark, f"{scratch}/t", base_path=base)
    assert table.current_version() == 0
    # a failed attempt left an uncommitted folder for version 1
    spark.createDataFrame([("junk", 0)], "key string, n long").write.parquet(table.path_of(1))
    assert [tuple(r) for r in table.read().collect()] == [("a", 1)]
    assert table.write(spark.createDataFrame([("b", 2)], "key string, n long")) == 1
    assert [tuple(r) for r in table.read().collect()] == [("b", 2)]
    assert [tuple(r) for r in spark.read.parquet(base).collect()] == [("a", 1)]
