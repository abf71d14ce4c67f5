"""One profile per user, from telemetry messages and behaviour logs together."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logtide.functions.times import epoch_day
from logtide.operators.tables import stored
from logtide.plans.behavior import distinct_rows
from logtide.plans.telemetry import APP_ITEMS_SQL, APP_MESSAGES_SQL, parse_json_messages_from_tables
from logtide.session import read_table


def user_profiles(messages: DataFrame, behavior: DataFrame) -> DataFrame:
    """Per user: first_ms, last_ms, active_days, flow, active_time and top_package.

    Times are those of messages and the beginnings of behaviour rows;
    ``active_days`` counts their UTC days.  ``top_package`` has the user's largest total
    of active time, ties going to the first in order.  Nulls count as 0, and a
    user of one side only has 0 for the other.  Rows are added up per user where they are read.
    """
    usage = stored(distinct_rows(behavior).where("userId IS NOT NULL"), "user-behaviour")
    total = F.aggregate(F.coalesce(F.col("data.activetime"), F.array().cast("array<bigint>")), F.lit(0).cast("bigint"), lambda a, x: a + F.coalesce(x, F.lit(0)))
    flow = F.aggregate(F.coalesce(F.col("items.flows"), F.array().cast("array<bigint>")), F.lit(0).cast("bigint"), lambda a, x: a + F.coalesce(x, F.lit(0)))
    nothing = F.lit(0).cast("bigint")
    seen = messages.where("user_id IS NOT NULL").select("user_id", F.col("time_ms").alias("ms"), flow.alias("flow"), nothing.alias("active_time"))
    seen = seen.union(usage.select("userId", "begintime", nothing, total))
    per_day = seen.groupBy("user_id", epoch_day("ms").alias("day")).agg(F.min("ms").alias("first_ms"), F.max("ms").alias("last_ms"), F.sum("flow").alias("flow"), F.sum("active_time").alias("active_time"))
    profiles = per_day.groupBy("user_id").agg(
        F.min("first_ms").alias("first_ms"), F.max("last_ms").alias("last_ms"), F.count("day").alias("active_days"), F.sum("flow").cast("bigint").alias("flow"), F.sum("active_time").cast("bigint").alias("active_time")
    )
    used = usage.select(F.col("userId").alias("user_id"), F.explode("data").alias("item")).where("item.package IS NOT NULL")
    used = used.groupBy("user_id", "item.package").agg(F.sum(F.coalesce("item.activetime", F.lit(0))).alias("time"))
    top = used.groupBy("user_id").agg(F.min(F.struct(-F.col("time"), "package")).alias("top")).select("user_id", F.col("top.package").alias("top_package"))
    return profiles.join(top, "user_id", "left")


def user_profiles_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A profile of every user in the telemetry messages or the behaviour logs."""
    return user_profiles(parse_json_messages_from_tables(spark, tables_dir), read_table(spark, tables_dir, "behavior_logs"))


#: DuckDB check of :func:`user_profiles_from_tables`.
USER_PROFILES_SQL = f"""
WITH b AS MATERIALIZED (SELECT DISTINCT * FROM behavior_logs WHERE userId IS NOT NULL),
i AS MATERIALIZED (SELECT userId, item.package AS package, coalesce(item.activetime, 0) AS t FROM (SELECT userId, unnest(data) AS item FROM b)),
seen AS (SELECT user_id, time_ms AS ms FROM ({APP_MESSAGES_SQL}) WHERE user_id IS NOT NULL UNION ALL SELECT userId, begintime FROM b),
p AS (SELECT userId, package, sum(t) AS t FROM i WHERE package IS NOT NULL GROUP BY 1, 2)
SELECT s.user_id, first_ms, last_ms, active_days, coalesce(f.flow, 0) AS flow, coalesce(a.t, 0) AS active_time, top.package AS top_package
FROM (SELECT user_id, min(ms) AS first_ms, max(ms) AS last_ms, count(DISTINCT floor(ms / 86400000.0)) AS active_days FROM seen GROUP BY 1) s
LEFT JOIN (SELECT user_id, CAST(sum(coalesce(flows, 0)) AS BIGINT) AS flow FROM ({APP_ITEMS_SQL}) GROUP BY 1) f ON f.user_id = s.user_id
LEFT JOIN (SELECT userId, CAST(sum(t) AS BIGINT) AS t FROM i GROUP BY 1) a ON a.userId = s.user_id
LEFT JOIN (SELECT userId, first(package ORDER BY t DESC, package) AS package FROM p GROUP BY 1) top ON top.userId = s.user_id
"""
