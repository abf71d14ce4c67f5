"""The clean click log stored once, split by event day, for jobs that need not parse the records again.

The archive holds every record that was ever added to it exactly once: typed clicks
under the day on which they happened, and records that cannot be parsed apart
from them.  Adding is repeatable, so a load that failed or ran twice does no harm.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logtide.plans.clickstream import CLEAN_CLICK_LOG_SQL, REFERER_HOST_SQL, click_day, count_course_clicks, count_search_clicks, course_clicks, parse_click_records, with_host
from logtide.schemas import RECORD_KEY
from logtide.session import new_run_dir, table_path
from logtide.sources.messages import once_per_record, read_record_files

CLICKS = "topic STRING, partition INT, offset BIGINT, ip STRING, time STRING, course_id INT, status_code INT, referer STRING, host STRING"
STORED = f"{CLICKS}, raw BINARY, reason STRING, rejected BOOLEAN, day STRING"
#: The folder of records without a valid event time or other field.
NO_DAY = "none"


class ClickArchive:
    """Clicks and rejected records under ``root``, in folders ``rejected=<>/day=<yyyyMMdd>``."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def _stored(self) -> DataFrame:
        return self.spark.read.schema(STORED).parquet(self.root)

    def add(self, records: DataFrame) -> None:
        """Parse message records and store those that the archive doesn't hold yet.

        One pass writes clicks and rejected records.  Of what is stored, only
        record keys are read, and only of days that occur in ``records``.
        Files are dealt out by day and size, so a busy day is written by many tasks.
        """
        self.spark.createDataFrame([], STORED).write.mode("append").partitionBy("rejected", "day").parquet(self.root)
        parsed = parse_click_records(records)
        rejected = F.col("reason").isNotNull()
        fields = [F.when(~rejected, F.col(c)).alias(c) for c in ("ip", "time", "course_id", "status_code", "referer")]
        rows = with_host(parsed.select(*RECORD_KEY, *fields, F.when(rejected, F.col("raw")).alias("raw"), "reason", rejected.alias("rejected")))
        rows = once_per_record(rows.withColumn("day", F.when(F.col("rejected"), NO_DAY).otherwise(click_day())))
        new = rows.join(self._stored().select("rejected", "day", *RECORD_KEY), ["rejected", "day", *RECORD_KEY], "left_anti")
        new.hint("rebalance", F.col("rejected"), F.col("day")).write.mode("append").partitionBy("rejected", "day").parquet(self.root)

    def clicks(self) -> DataFrame:
        """One row per clean record, course 0 included, with its ``day`` and referring ``host`` (``""`` when none)."""
        return self._stored().where("NOT rejected").select(*RECORD_KEY, "day", "ip", "time", "course_id", "status_code", "referer", "host")

    def rejects(self) -> DataFrame:
        """Records that cannot be parsed: their bytes unchanged and the first failed check."""
        return self._stored().where("rejected").select(*RECORD_KEY, "raw", "reason")


def rebuild_counters(clicks: DataFrame, out_root: str) -> dict[str, str]:
    """Write the daily course and search counters of archived clicks; only the days present are replaced.

    Both are counts over few narrow columns of the archive, combined before
    they are sent on.  Returns the paths written.
    """
    paths = {"course": f"{out_root}/course_clickcount", "search": f"{out_root}/course_search_clickcount"}
    named = course_clicks(clicks)
    for name, table in (("course", count_course_clicks(named)), ("search", count_search_clicks(named.where("host <> ''")))):
        table.hint("rebalance", F.col("day")).write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("day").parquet(paths[name])
    return paths


def clean_click_archive_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The whole click log as an archive split by day, read back."""
    archive = ClickArchive(spark, new_run_dir(spark, "click-archive"))
    archive.add(read_record_files(spark, table_path(tables_dir, "access_messages")))
    return archive.clicks()


def clickstream_backfill_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Archive the whole click log and rebuild both daily counter tables from it; returns the course table."""
    root = new_run_dir(spark, "clickstream-backfill")
    archive = ClickArchive(spark, f"{root}/clicks")
    archive.add(read_record_files(spark, table_path(tables_dir, "access_messages")))
    course = rebuild_counters(archive.clicks(), root)["course"]
    return spark.read.schema("course_id INT, day_course STRING, click_count BIGINT, day STRING").parquet(course).select("day", "course_id", "day_course", "click_count")


#: DuckDB check of :func:`clean_click_archive_from_tables`.
CLEAN_CLICK_ARCHIVE_SQL = f"""
SELECT c.topic, c."partition", c."offset", substr(c.time, 1, 8) AS day, c.ip, c.time, c.course_id, c.status_code, c.referer, h.host
FROM ({CLEAN_CLICK_LOG_SQL}) c JOIN ({REFERER_HOST_SQL}) h USING (topic, "partition", "offset")
"""
