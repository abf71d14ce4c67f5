"""Physical plans: pruning and pushdown at the scan, hash aggregation, no Python evaluation."""

import pytest

from logtide.plans import blacklist, cells, clickstream, telemetry, words


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize(
    "query",
    [
        clickstream.daily_course_clicks_from_tables,
        clickstream.daily_search_clicks_from_tables,
        clickstream.clean_click_log_from_tables,
        telemetry.daily_app_metrics_from_tables,
        telemetry.accumulate_totals_from_tables,
        words.word_count_from_tables,
        blacklist.blacklist_filter_from_tables,
    ],
)
def test_no_python_and_no_sort_aggregation(spark, tables_dir, query):
    plan = _plan(query(spark, tables_dir))
    assert "Python" not in plan and "ArrowEval" not in plan
    assert "SortAggregate" not in plan


def test_latest_cell_combines_before_the_shuffle(spark, tables_dir):
    # The latest value is a string, so this aggregate is sort-based; it still
    # runs a partial aggregate on each input partition before the exchange.
    plan = _plan(cells.cell_upsert_sink_from_tables(spark, tables_dir))
    assert "Python" not in plan
    assert plan.count("Aggregate") >= 2 and "Exchange" in plan


def test_click_scan_reads_only_needed_columns(spark, tables_dir):
    plan = _plan(clickstream.daily_course_clicks_from_tables(spark, tables_dir))
    schema = plan[plan.index("ReadSchema: ") :].split("\n")[0] if "ReadSchema: " in plan else plan
    assert "value" in schema and "timestamp" not in schema and "key:" not in schema


def test_cell_filters_reach_the_scan(spark, tables_dir):
    plan = _plan(cells.course_counter_scan_from_tables(spark, tables_dir))
    assert "PushedFilters: [IsNotNull(table_name)" in plan or "EqualTo(table_name,course_clickcount)" in plan


def test_bucketed_archive_needs_no_dedupe_shuffle(spark, tables_dir, scratch):
    from logtide.sources.messages import archive_records, read_record_files

    records = read_record_files(spark, f"{tables_dir}/access_messages.parquet")
    archive = archive_records(records, "clicks_archive", f"{scratch}/archive", 4)
    previous = spark.conf.get("spark.sql.adaptive.enabled")
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        on_archive = clickstream.daily_course_clicks_of(archive)
        plain = clickstream.daily_course_clicks_of(records)
        assert _plan(on_archive).count("Exchange hashpartitioning") == 1
        assert _plan(plain).count("Exchange hashpartitioning") == 2
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", previous)
    assert sorted(map(tuple, on_archive.collect())) == sorted(map(tuple, plain.collect()))
