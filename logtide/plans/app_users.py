"""Distinct users of each app package: per day, week and month, and how many of the new ones return.

Stored counters count items, and counts of users can't be added up over days,
so both jobs start from the days on which a user had an item of a package.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from logtide.functions.times import epoch_day, millis_to_day
from logtide.plans.telemetry import APP_ITEMS_SQL, flatten_items, parse_app_records, valid_messages
from logtide.session import table_path
from logtide.sources.messages import read_record_files

#: Days that the spans of a week and a month hold, the last one included.
WEEK, MONTH = 7, 30


def active_days(items: DataFrame) -> DataFrame:
    """One row per (package_id, user_id, day) with an item, and whether one of them marks the user as ``new``.

    ``at`` counts days from 1970.  Items are reduced where they are read, so a
    package or user with most items costs one row per day and task.
    """
    known = items.where("user_id IS NOT NULL AND package_id IS NOT NULL")
    days = known.select("package_id", "user_id", epoch_day("time_ms").alias("at"), millis_to_day("time_ms").alias("day"), (F.col("is_new_user") == 1).alias("new"))
    return days.groupBy("package_id", "user_id", "at", "day").agg(F.max(F.coalesce("new", F.lit(False))).alias("new"))


def active_users(items: DataFrame) -> DataFrame:
    """Per (day, package_id) with an item: distinct users on that day, and in the week and month that end with it.

    A user counts in a span from the day of an item until the span no longer
    reaches back to it.  That is a step up and a step down for each run of days, and
    running totals of the steps are the exact counts: no item is copied to
    each span that it lies in.
    """
    days = active_days(items)
    following = F.lead("at").over(Window.partitionBy("package_id", "user_id").orderBy("at")) - F.col("at")
    spans = days.select("package_id", "at", "day", F.coalesce(following, F.lit(MONTH)).alias("gap"))

    def step(at: Column, day: Column, *by: int) -> Column:
        return F.struct(at.alias("at"), day.cast("string").alias("day"), *[F.lit(n).alias(c) for n, c in zip(by, ("daily", "weekly", "monthly"), strict=True)])

    steps = F.array(
        step(F.col("at"), F.col("day"), 1, 1, 1),
        step(F.col("at") + F.least("gap", F.lit(WEEK)), F.lit(None), 0, -1, 0),
        step(F.col("at") + F.least("gap", F.lit(MONTH)), F.lit(None), 0, 0, -1),
    )
    per_day = spans.select("package_id", F.inline(steps)).groupBy("package_id", "at").agg(F.max("day").alias("day"), *[F.sum(c).alias(c) for c in ("daily", "weekly", "monthly")])
    # One row per day and package from here on.
    so_far = Window.partitionBy("package_id").orderBy("at").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    totals = per_day.select("day", "package_id", F.col("daily").alias("daily_users"), F.sum("weekly").over(so_far).alias("weekly_users"), F.sum("monthly").over(so_far).alias("monthly_users"))
    return totals.where("day IS NOT NULL")


def retention(items: DataFrame) -> DataFrame:
    """Per (package_id, joined_day, days_later): users who joined that day, and those of them with an item so many days later.

    A user joins a package on the day of the earliest item that marks them as
    new; users without one never join, and items before it are ignored.
    """
    joined = F.min(F.when(F.col("new"), F.struct("at", "day"))).over(Window.partitionBy("package_id", "user_id"))
    since = active_days(items).select("package_id", "at", joined.alias("joined")).where(F.col("at") >= F.col("joined.at"))
    active = since.groupBy("package_id", "joined", (F.col("at") - F.col("joined.at")).alias("days_later")).agg(F.count(F.lit(1)).alias("active_users"))
    # Everyone who joined is active on the joining day.
    members = F.max(F.when(F.col("days_later") == 0, F.col("active_users"))).over(Window.partitionBy("package_id", "joined"))
    return active.select("package_id", F.col("joined.day").alias("joined_day"), "days_later", members.alias("joined_users"), "active_users")


def _items(spark: SparkSession, tables_dir: str) -> DataFrame:
    return flatten_items(valid_messages(parse_app_records(read_record_files(spark, table_path(tables_dir, "app_messages")))))


def app_active_users_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct daily, weekly and monthly users of each package over all telemetry messages."""
    return active_users(_items(spark, tables_dir))


def app_user_retention_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many of each day's new users of a package were active again on each later day."""
    return retention(_items(spark, tables_dir))


_USER_DAYS_SQL = f"""
SELECT package_id, user_id, CAST(floor(time_ms / 86400000.0) AS BIGINT) AS nth, max(coalesce(is_new_user = 1, false)) AS new
FROM ({APP_ITEMS_SQL}) WHERE user_id IS NOT NULL AND package_id IS NOT NULL GROUP BY 1, 2, 3
"""

#: DuckDB check of :func:`app_active_users_from_tables`: count the users of each span anew.
APP_ACTIVE_USERS_SQL = f"""
WITH u AS MATERIALIZED ({_USER_DAYS_SQL}), d AS (SELECT DISTINCT package_id, nth FROM u)
SELECT strftime(DATE '1970-01-01' + CAST(d.nth AS INTEGER), '%Y%m%d') AS day, d.package_id,
  count(DISTINCT user_id) FILTER (u.nth = d.nth) AS daily_users, count(DISTINCT user_id) FILTER (u.nth > d.nth - {WEEK}) AS weekly_users, count(DISTINCT user_id) AS monthly_users
FROM d JOIN u ON u.package_id = d.package_id AND u.nth BETWEEN d.nth - {MONTH - 1} AND d.nth GROUP BY d.nth, d.package_id
"""

#: DuckDB check of :func:`app_user_retention_from_tables`.
APP_USER_RETENTION_SQL = f"""
WITH u AS MATERIALIZED ({_USER_DAYS_SQL}), j AS (SELECT package_id, user_id, min(nth) AS joined FROM u WHERE new GROUP BY 1, 2),
n AS (SELECT package_id, joined, count(*) AS joined_users FROM j GROUP BY 1, 2)
SELECT package_id, strftime(DATE '1970-01-01' + CAST(joined AS INTEGER), '%Y%m%d') AS joined_day, nth - joined AS days_later, joined_users, count(*) AS active_users
FROM u JOIN j USING (package_id, user_id) JOIN n USING (package_id, joined) WHERE nth >= joined GROUP BY package_id, joined, nth - joined, joined_users
"""
