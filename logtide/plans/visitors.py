"""What visitors of the course site do: their visits, and which courses share visitors."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from logtide.functions.clicks import referer_host
from logtide.functions.times import local_to_epoch_millis
from logtide.operators.tables import stored
from logtide.plans.clickstream import CLEAN_CLICK_LOG_SQL, COURSE_CLICKS_SQL, REFERER_HOST_SQL, parse_click_records
from logtide.schemas import RECORD_KEY
from logtide.session import table_path
from logtide.sources.messages import once_per_record, read_record_files

#: A longer pause between two clicks starts a new visit.
PAUSE_S = 30 * 60


def site_visits(clicks: DataFrame, pause_s: int = PAUSE_S) -> DataFrame:
    """Visits of each ip: (ip, started, ended, duration_s, click_count, course_count, host).

    ``clicks`` has the record key, ip, time (``yyyyMMddHHmmss``), ``second``
    (since 1970), course_id and host.  A visit goes on while each click comes at most
    ``pause_s`` seconds after the one before; ``host`` is that of its first click
    (of several in that second, the one with the smallest record key).

    Clicks of one ip within one stretch of ``pause_s`` seconds always belong
    together, so they are added up first, with the set of their courses.  An ip
    then has few rows however often it clicks, and they are sent on once: pauses
    between stretches are looked for, and visits put together, where they arrive.
    Clicks without an ip or a time belong to no visit.
    """
    stretch = F.floor(F.col("second") / pause_s).alias("stretch")
    opening = F.min(F.struct("second", *RECORD_KEY, "time", "host")).alias("opening")
    closing = F.max(F.struct("second", "time")).alias("closing")
    courses = F.collect_set(F.when(F.col("course_id") != 0, F.col("course_id"))).alias("courses")
    known = clicks.where(F.col("ip").isNotNull() & F.col("second").isNotNull())
    parts = stored(known.groupBy("ip", stretch).agg(F.count(F.lit(1)).alias("clicks"), opening, closing, courses), "visit-parts")
    # The record key has told which click of a second came first; it is not sent on.
    parts = parts.withColumn("opening", F.struct("opening.second", "opening.time", "opening.host"))
    in_order = Window.partitionBy("ip").orderBy("stretch")
    fresh = F.coalesce(F.col("opening.second") - F.lag("closing.second").over(in_order) > pause_s, F.lit(True))
    visits = parts.withColumn("began", F.when(fresh, F.col("stretch"))).withColumn("visit", F.last("began", ignorenulls=True).over(in_order))
    whole = visits.groupBy("ip", "visit").agg(
        F.min("opening").alias("opening"), F.max("closing").alias("closing"), F.sum("clicks").cast("bigint").alias("click_count"), F.flatten(F.collect_list("courses")).alias("courses")
    )
    course_count = F.size(F.array_distinct("courses")).cast("bigint").alias("course_count")
    return whole.select("ip", F.col("opening.time").alias("started"), F.col("closing.time").alias("ended"), (F.col("closing.second") - F.col("opening.second")).alias("duration_s"), "click_count", course_count, "opening.host")


def course_recommendations(clicks: DataFrame, k: int = 10) -> DataFrame:
    """For each course the ``k`` others whose visitors overlap most: (course_id, position, similar_course_id, shared_visitors, similarity).

    ``clicks`` has ip and course_id.  Similarity is the share of visitors of
    either course that visited both; ties go to the smaller course.  A
    visitor's clicks are reduced to the set of courses first, and pairs of courses are
    counted where they arise, so what is sent on depends on the number of courses.
    """
    visited = stored(clicks.select("ip", "course_id").distinct(), "course-visitors")
    visitors = visited.groupBy("course_id").agg(F.count(F.lit(1)).alias("visitors"))
    sets = visited.groupBy("ip").agg(F.sort_array(F.collect_set("course_id")).alias("courses"))
    pairs = sets.select("courses", F.posexplode("courses").alias("at", "a")).select("a", F.explode(F.slice("courses", F.col("at") + 2, F.size("courses"))).alias("b"))
    shared = stored(pairs.groupBy("a", "b").agg(F.count(F.lit(1)).alias("shared_visitors")), "course-pairs")
    both = shared.select(F.col("a").alias("course_id"), F.col("b").alias("similar_course_id"), "shared_visitors").union(shared.select("b", "a", "shared_visitors"))
    both = both.join(visitors, "course_id").join(visitors.toDF("similar_course_id", "others"), "similar_course_id")
    similarity = F.col("shared_visitors") / (F.col("visitors") + F.col("others") - F.col("shared_visitors"))
    best = Window.partitionBy("course_id").orderBy(F.desc("similarity"), "similar_course_id")
    ranked = both.withColumn("similarity", similarity).withColumn("position", F.row_number().over(best)).where(F.col("position") <= k)
    return ranked.select("course_id", "position", "similar_course_id", "shared_visitors", "similarity")


def _clicks(spark: SparkSession, tables_dir: str) -> DataFrame:
    parsed = parse_click_records(read_record_files(spark, table_path(tables_dir, "access_messages"))).where("reason IS NULL")
    second = F.floor(local_to_epoch_millis("event_time") / 1000).alias("second")
    return once_per_record(parsed.select(*RECORD_KEY, "ip", "time", second, "course_id", referer_host("referer").alias("host")))


def site_visits_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Visits of every ip over the whole click log."""
    return site_visits(_clicks(spark, tables_dir))


def course_recommendations_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten courses most similar to each course by their visitors, over the whole click log."""
    return course_recommendations(_clicks(spark, tables_dir).where("course_id <> 0"))


#: DuckDB check of :func:`site_visits_from_tables`: compare each click with the one before.
SITE_VISITS_SQL = f"""
WITH c AS MATERIALIZED (
  SELECT c.*, h.host, CAST(epoch(strptime(c.time, '%Y%m%d%H%M%S')) AS BIGINT) AS s
  FROM ({CLEAN_CLICK_LOG_SQL}) c JOIN ({REFERER_HOST_SQL}) h USING (topic, "partition", "offset")
), f AS (
  SELECT *, coalesce(s - lag(s) OVER w > {PAUSE_S}, true) AS fresh FROM c WINDOW w AS (PARTITION BY ip ORDER BY s, topic, "partition", "offset")
), v AS (
  SELECT *, count_if(fresh) OVER (PARTITION BY ip ORDER BY s, topic, "partition", "offset" ROWS UNBOUNDED PRECEDING) AS visit FROM f
)
SELECT ip, min(time) AS started, max(time) AS ended, max(s) - min(s) AS duration_s, count(*) AS click_count,
  count(DISTINCT nullif(course_id, 0)) AS course_count, first(host ORDER BY s, topic, "partition", "offset") AS host
FROM v GROUP BY ip, visit
"""

#: DuckDB check of :func:`course_recommendations_from_tables`.
COURSE_RECOMMENDATIONS_SQL = f"""
WITH v AS MATERIALIZED (SELECT DISTINCT ip, course_id FROM ({COURSE_CLICKS_SQL})), n AS (SELECT course_id, count(*) AS n FROM v GROUP BY 1),
p AS (SELECT a.course_id, b.course_id AS other, count(*) AS shared FROM v a JOIN v b ON a.ip = b.ip AND a.course_id <> b.course_id GROUP BY 1, 2),
r AS (SELECT p.*, shared / CAST(n.n + m.n - shared AS DOUBLE) AS similarity FROM p JOIN n ON n.course_id = p.course_id JOIN n m ON m.course_id = other)
SELECT course_id, CAST(row_number() OVER best AS INTEGER) AS position, other AS similar_course_id, shared AS shared_visitors, similarity
FROM r WINDOW best AS (PARTITION BY course_id ORDER BY similarity DESC, other) QUALIFY row_number() OVER best <= 10
"""
