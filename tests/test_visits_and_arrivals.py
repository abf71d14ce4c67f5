"""Visits, recommendations, completeness, lost records, profiles and hot courses.

All clicks, users and records are made up for the test; one visitor, day or partition holds most of them.
"""

import datetime as dt
import random
from collections import defaultdict

from logtide.plans import arrivals as A
from logtide.plans import user_profiles as P
from logtide.plans import visitors as V
from logtide.schemas import MESSAGE_RECORD
from logtide.sources.messages import stream_record_files
from logtide.streaming.hot_courses import run_hot_courses
from logtide.streaming.runner import AVAILABLE_NOW, processing_time
from tests.compare import assert_same_rows

T0 = dt.datetime(2024, 3, 1)
CLICKS = "topic string, partition int, offset long, ip string, time string, second long, course_id int, host string"


def test_visits_equal_comparing_each_click_with_the_last(spark):
    rng = random.Random(3)
    rows = []
    for i in range(800):
        second = rng.choice([0, 1799, 1800, 1801, 3600, 5401, rng.randrange(200_000)])
        rows.append(("t", i % 3, i, rng.choice(["hot", "hot", "hot", "b", "c"]), (T0 + dt.timedelta(seconds=second)).strftime("%Y%m%d%H%M%S"), second, rng.randrange(4), rng.choice(["", "h", "k"])))
    visits, by_ip = [], defaultdict(list)
    for r in rows:
        by_ip[r[3]].append(r)
    for ip, clicks in by_ip.items():
        clicks.sort(key=lambda r: (r[5], r[:3]))
        own = []
        for click in [*clicks, None]:
            if own and (click is None or click[5] - own[-1][5] > 1800):
                visits.append((ip, own[0][4], own[-1][4], own[-1][5] - own[0][5], len(own), len({c[6] for c in own} - {0}), own[0][7]))
                own = []
            own.append(click)
    clicks = spark.createDataFrame(rows, CLICKS)
    assert sorted(map(tuple, V.site_visits(clicks.repartition(4)).collect())) == sorted(visits)


def test_visits_are_put_together_with_one_shuffle(spark):
    clicks = spark.createDataFrame([("t", 0, 0, "a", "20240301000000", 0, 5, "h")], CLICKS)
    plan = V.site_visits(clicks)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange hashpartitioning(ip") == plan.count("Exchange") == 1


def test_visits_of_odd_clicks(spark):
    rows = [
        ("t", 0, 1, "", "20240301000000", 0, None, None),
        ("t", 0, 0, "", "20240301000000", 0, 0, "h"),
        ("t", 0, 2, "", "20240301003000", 1800, 5, "k"),
        ("t", 0, 3, "", "20240301003000", 1800, 5, None),
        ("t", 0, 4, None, "20240301000000", 0, 5, "h"),
        ("t", 0, 5, "b", None, None, 5, "h"),
        ("t", 0, 6, "c", "19691231235959", -1, None, None),
    ]
    found = V.site_visits(spark.createDataFrame(rows, CLICKS)).collect()
    assert sorted(map(tuple, found)) == [("", "20240301000000", "20240301003000", 1800, 4, 1, "h"), ("c", "19691231235959", "19691231235959", 0, 1, 0, None)]
    assert V.site_visits(spark.createDataFrame([], CLICKS)).collect() == []


def test_recommendations_small_case(spark):
    seen = {1: "abcd", 2: "abce", 3: "ab", 4: "z", 5: "cd"}
    clicks = [(ip, course) for course, ips in seen.items() for ip in ips] * 3
    found = V.course_recommendations(spark.createDataFrame(clicks, "ip string, course_id int"), k=2).orderBy("course_id", "position").collect()
    assert [tuple(r)[:4] for r in found] == [(1, 1, 2, 3), (1, 2, 3, 2), (2, 1, 1, 3), (2, 2, 3, 2), (3, 1, 1, 2), (3, 2, 2, 2), (5, 1, 1, 2), (5, 2, 2, 1)]
    assert found[0]["similarity"] == 3 / 5


def test_completeness_small_case(spark):
    late = [("20240301", T0 + dt.timedelta(days=1, seconds=s)) for s in (0, 5)]
    rows = [("20240301", T0 + dt.timedelta(seconds=i // 2)) for i in range(198)] + late + [("20240302", T0)]
    found = {r["day"]: tuple(r)[1:] for r in A.click_completeness(spark.createDataFrame(rows, "day string, timestamp timestamp").repartition(4)).collect()}
    assert found == {"20240301": (200, 198, T0 + dt.timedelta(seconds=98), T0 + dt.timedelta(days=1, seconds=5)), "20240302": (1, 1, T0, T0)}


def test_lost_records_part_runs(spark):
    rows = [("a", 0, i, T0 + dt.timedelta(seconds=i % 7)) for i in range(500) if i not in (0, 100, 101, 499)] * 2
    rows += [("a", 1, 5, T0), ("A", 0, 100, T0), ("a", 1, 2**62, T0)]
    found = A.stored_runs(spark.createDataFrame(rows, "topic string, partition int, offset long, timestamp timestamp").repartition(5)).collect()
    assert sorted(tuple(r)[:5] for r in found) == [("A", 0, 100, 100, 1), ("a", 0, 1, 99, 198), ("a", 0, 102, 498, 794), ("a", 1, 5, 5, 1), ("a", 1, 2**62, 2**62, 1)]


def test_profiles_small_case(spark):
    items = "items array<struct<flows: bigint>>"
    messages = spark.createDataFrame([(1, 5, [(3,), (None,)]), (1, 86_400_000, None), (None, 1, [(9,)]), (3, -1, [])], f"user_id long, time_ms long, {items}")
    rows = [(0, [(5, "b"), (2, "a"), (3, "a"), (None, None)], "d", 1, 1), (None, [(50, None)], "d", 1, 2), (None, None, "d", 1, None)]
    behavior = spark.createDataFrame(rows * 2, "begintime long, data array<struct<activetime: bigint, package: string>>, day string, endtime long, userId long")
    want = [(1, 0, 86_400_000, 2, 3, 10, "a"), (2, None, None, 0, 0, 50, None), (3, -1, -1, 1, 0, 0, None)]
    assert sorted(map(tuple, P.user_profiles(messages, behavior).collect())) == want


def _click(second, course, offset):
    line = f"10.0.0.1\t{T0 + dt.timedelta(seconds=second)}\tGET class/{course}.html HTTP/1.1\t200\t-"
    return (None, bytearray(line.encode()), "course-access", 0, offset, T0, 0)


def test_hot_courses_while_the_stream_runs_and_after_a_restart(spark, scratch):
    landing = f"{scratch}/in"
    first, second = [_click(0, 5, 0), _click(299, 5, 1), _click(300, 7, 2), _click(0, 5, 0)], [_click(1, 7, 3), _click(2, 7, 4), (None, bytearray(b"junk"), "course-access", 0, 5, T0, 0)]
    counts = []
    for rows in (first, second):
        spark.createDataFrame(rows, MESSAGE_RECORD).coalesce(1).write.mode("append").parquet(landing)
        job = run_hot_courses(stream_record_files(spark, landing), f"{scratch}/job", processing_time("1 second"))
        job.catch_up()
        found = job.result().orderBy("window_end", "position").collect()
        assert job.query.isActive
        job.stop()
        counts.append([((r["window_end"] - T0).seconds, r["position"], r["course_id"], r["click_count"]) for r in found])
    middle = [(s, p, *c) for s in range(600, 3601, 300) for p, c in ((1, (5, 2)), (2, (7, 1)))]
    assert counts[0] == [(300, 1, 5, 2), *middle, (3900, 1, 7, 1)]
    assert counts[1][:4] == [(300, 1, 5, 2), (300, 2, 7, 2), (600, 1, 7, 3), (600, 2, 5, 2)] and len(counts[1]) == 25
    assert run_hot_courses(stream_record_files(spark, landing), f"{scratch}/job", AVAILABLE_NOW).result().count() == 25


def test_stored_tables_match_duckdb(spark, duck, tables_dir):
    assert_same_rows(V.site_visits_from_tables(spark, tables_dir), duck, V.SITE_VISITS_SQL)
    assert_same_rows(V.course_recommendations_from_tables(spark, tables_dir), duck, V.COURSE_RECOMMENDATIONS_SQL)
    assert_same_rows(A.daily_click_completeness_from_tables(spark, tables_dir), duck, A.DAILY_CLICK_COMPLETENESS_SQL)
    assert_same_rows(A.message_loss_audit_from_tables(spark, tables_dir), duck, A.MESSAGE_LOSS_AUDIT_SQL)
    assert_same_rows(P.user_profiles_from_tables(spark, tables_dir), duck, P.USER_PROFILES_SQL)
