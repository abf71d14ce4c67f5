"""Keyed tables: column-mapped scans, versioned rewrites and named overwrites.

A keyed table is stored as Parquet.  Rewriting a table from a plan that
reads it would destroy it mid-read, so a rewrite always goes to a new
version folder and becomes current only after the write has succeeded.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logtide.session import new_run_dir


@contextmanager
def shuffles_removed(spark: SparkSession) -> Iterator[None]:
    """What is written meanwhile leaves no shuffle files on the executors' disks."""
    setting = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
    before = spark.conf.get(setting, "false")
    spark.conf.set(setting, "true")
    try:
        yield
    finally:
        spark.conf.set(setting, before)


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` once to the shared work folder and read it back.

    Later steps then neither repeat the work nor depend on files of an
    executor that may be lost.
    """
    path = new_run_dir(df.sparkSession, name)
    with shuffles_removed(df.sparkSession):
        df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def scan_mapped(df: DataFrame, mapping: dict[str, tuple[str, str]]) -> DataFrame:
    """Project a stored table through a column mapping.

    ``mapping`` maps each output column to ``(stored column, type)``; an
    absent cell reads as null.  Rows are neither added, dropped nor merged.
    """
    return df.select(*[F.col(src).cast(kind).alias(out) for out, (src, kind) in mapping.items()])


class VersionedTable:
    """A table whose rewrites land in new version folders ``v=<n>``.

    The current version is the largest one recorded in ``_commits``; a
    version is recorded only after its data is fully written, so readers
    keep seeing the previous version until then.  ``base_path`` optionally
    names an existing table that serves as version 0.  With ``keep``, only so
    many of the versions that this object has written stay; a reader has until
    the next ``keep`` writes to finish.
    """

    def __init__(self, spark: SparkSession, root: str, base_path: str | None = None, keep: int | None = None):
        self.spark = spark
        self.root = root.rstrip("/")
        self.base_path = base_path
        self.keep = keep
        self.written: list[int] = []

    def _commits(self) -> DataFrame:
        return self.spark.read.schema("version BIGINT").json(f"{self.root}/_commits")

    def current_version(self) -> int | None:
        try:
            row = self._commits().agg(F.max("version")).first()
        except Exception as err:  # no commit folder yet
            if "PATH_NOT_FOUND" in str(err) or "does not exist" in str(err):
                return 0 if self.base_path else None
            raise
        if row is None or row[0] is None:
            return 0 if self.base_path else None
        return int(row[0])

    def path_of(self, version: int) -> str:
        if version == 0 and self.base_path:
            return self.base_path
        return f"{self.root}/v={version}"

    def read(self) -> DataFrame:
        version = self.current_version()
        if version is None:
            raise FileNotFoundError(f"table {self.root} has no committed version")
        return self.spark.read.parquet(self.path_of(version))

    def write(self, df: DataFrame) -> int:
        """Write ``df`` as the next version, then record it; returns the new version number."""
        current = self.current_version()
        version = 1 if current is None else current + 1
        # A folder left by a failed attempt at this version was never committed
        # (readers never see it), so the retry overwrites it.
        df.write.mode("overwrite").parquet(self.path_of(version))
        self.spark.createDataFrame([(version,)], "version BIGINT").coalesce(1).write.mode("append").json(f"{self.root}/_commits")
        self.written.append(version)
        while self.keep and len(self.written) > self.keep:
            old = self.spark._jvm.org.apache.hadoop.fs.Path(f"{self.root}/v={self.written.pop(0)}")
            old.getFileSystem(self.spark._jsparkSession.sessionState().newHadoopConf()).delete(old, True)
        return version


def overwrite_named_table(df: DataFrame, name: str, path: str) -> DataFrame:
    """Replace the named table's whole contents with ``df`` (stored at ``path``) and read it back by name."""
    df.write.mode("overwrite").option("path", path).saveAsTable(name)
    return df.sparkSession.table(name)


def bucketed_table(df: DataFrame, name: str, path: str | None, key: str, buckets: int) -> DataFrame:
    """Store ``df`` as a table pre-split into ``buckets`` by ``key`` (sorted within buckets).

    Joins and aggregations on ``key`` against another table bucketed the same
    way then need no shuffle.  Without a ``path`` the table lies in the
    session's warehouse, and dropping it frees its disk space.
    """
    writer = df.write.mode("overwrite").bucketBy(buckets, key).sortBy(key)
    if path:
        writer = writer.option("path", path)
    with shuffles_removed(df.sparkSession):
        writer.saveAsTable(name)
    return df.sparkSession.table(name)
