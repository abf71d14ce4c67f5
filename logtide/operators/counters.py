"""Replay-safe counters: one replaceable delta per batch, totals summed on read.

A streaming sink runs at least once per batch: after a failure the same
batch id comes again.  Each batch therefore *overwrites* its own delta
folder ``batch_id=<n>``, so a replay replaces what it wrote instead of adding
to it, and the totals are the grouped sum of all deltas.  Batch ids restart
with a new checkpoint, so a store belongs to one checkpoint (keep both in one
job folder).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


#: Batches whose deltas lie in one folder, so that readers list only the folders they need.
SPAN = 100


class BatchDeltaStore:
    """Per-batch deltas of keyed measures under ``root``, in folders ``span=<n>/batch_id=<n>``.

    ``schema`` names the key and measure columns of a delta; ``keys`` are
    the columns the totals group by and ``measures`` the ones they sum.
    A delta is written in at most ``files`` files; raise it where one batch
    brings many millions of keys.
    """

    def __init__(self, spark: SparkSession, root: str, schema: T.StructType, keys, measures, files: int = 4):
        self.spark = spark
        self.root = root.rstrip("/")
        self.schema = schema
        self.keys = list(keys)
        self.measures = list(measures)
        self.files = files

    def _folder(self, batch_id: int) -> str:
        return f"{self.root}/span={batch_id // SPAN}/batch_id={batch_id}"

    def _empty(self) -> DataFrame:
        return self.spark.createDataFrame([], self.schema)

    def create(self) -> "BatchDeltaStore":
        """Make the store readable before any batch has arrived (an empty delta, batch -1)."""
        self._empty().write.mode("overwrite").parquet(self._folder(-1))
        return self

    def write(self, delta: DataFrame, batch_id: int) -> None:
        """Replace batch ``batch_id``'s delta with ``delta`` (idempotent under replay).

        The delta's rows are shuffled to its files, so that the work that makes
        them keeps all its tasks, however few files it ends in.
        """
        delta.select(*[f.name for f in self.schema.fields]).repartition(self.files).write.mode("overwrite").parquet(self._folder(batch_id))

    def deltas(self, after_batch: int | None = None, up_to_batch: int | None = None) -> DataFrame:
        """All deltas with their ``batch_id``; the bounds prune whole batch folders.

        With ``after_batch``, only folders that hold later batches are listed.
        """
        with_batch = T.StructType([*self.schema.fields, T.StructField("batch_id", T.LongType())])
        folders = [self.root]
        if after_batch is not None:
            root = self.spark._jvm.org.apache.hadoop.fs.Path(self.root)
            files = root.getFileSystem(self.spark._jsparkSession.sessionState().newHadoopConf())
            spans = [s.getPath().getName() for s in files.listStatus(root) if s.getPath().getName().startswith("span=")]
            folders = [f"{self.root}/{s}" for s in spans if int(s[5:]) >= (after_batch + 1) // SPAN]
            if not folders:
                return self.spark.createDataFrame([], with_batch)
        df = self.spark.read.schema(with_batch).option("basePath", self.root).parquet(*folders)
        if after_batch is not None:
            df = df.where(F.col("batch_id") > after_batch)
        if up_to_batch is not None:
            df = df.where(F.col("batch_id") <= up_to_batch)
        return df

    def _sum(self, df: DataFrame) -> DataFrame:
        sums = [F.sum(m).cast("bigint").alias(m) for m in self.measures]
        return df.groupBy(*self.keys).agg(*sums)

    def totals(self, after_batch: int | None = None, up_to_batch: int | None = None) -> DataFrame:
        """Sum of the measures per key over the deltas (in the bounds, if given).

        Without bounds, the latest snapshot (see :meth:`compact`) stands in
        for the deltas it covers, so only newer deltas are read.
        """
        if after_batch is None and up_to_batch is None:
            last = self.last_snapshot()
            if last is not None:
                cols = [f.name for f in self.schema.fields]
                newer = self.deltas(after_batch=last[1]).select(*cols)
                return self._sum(self._snapshot(last[0]).select(*cols).unionByName(newer))
        return self._sum(self.deltas(after_batch, up_to_batch))

    # Snapshots live in ``_snapshots`` (folders starting with "_" are not read as deltas).

    def _snapshot(self, version: int) -> DataFrame:
        return self.spark.read.schema(self.schema).parquet(f"{self.root}/_snapshots/v={version}")

    def last_snapshot(self) -> tuple[int, int] | None:
        """(version, last batch covered) of the latest snapshot, or None."""
        try:
            row = (
                self.spark.read.schema("version BIGINT, up_to_batch BIGINT")
                .json(f"{self.root}/_snapshots/_log")
                .orderBy(F.col("version").desc())
                .first()
            )
        except Exception as err:
            if "PATH_NOT_FOUND" in str(err) or "does not exist" in str(err):
                return None
            raise
        return None if row is None else (int(row["version"]), int(row["up_to_batch"]))

    def compact(self, up_to_batch: int) -> None:
        """Write the totals through ``up_to_batch`` as a snapshot: the last snapshot plus the newer deltas.

        Each compaction reads only the deltas since the previous one, so the
        cost of reading totals stays bounded however long the stream runs.
        Deltas stay in place (a replay still overwrites its own delta; a
        replay older than the snapshot is not expected, as batches commit in order).
        """
        last = self.last_snapshot()
        if last is not None and last[1] >= up_to_batch:
            return
        cols = [f.name for f in self.schema.fields]
        newer = self.deltas(after_batch=None if last is None else last[1], up_to_batch=up_to_batch).select(*cols)
        base = newer if last is None else self._snapshot(last[0]).select(*cols).unionByName(newer)
        version = 1 if last is None else last[0] + 1
        keyed = self._sum(base).select(*cols)
        keyed.write.mode("overwrite").parquet(f"{self.root}/_snapshots/v={version}")
        self.spark.createDataFrame([(version, up_to_batch)], "version BIGINT, up_to_batch BIGINT").coalesce(1).write.mode(
            "append"
        ).json(f"{self.root}/_snapshots/_log")


def lookup_counters(keys: DataFrame, key_col: str, counters: DataFrame, counter_key: str, value_col: str) -> DataFrame:
    """Counter value for each distinct key, 0 when the key has no counter (keys match exactly).

    A left join on the key; both sides shuffle by key, so neither needs to fit
    in one executor.
    """
    wanted = keys.select(key_col).where(F.col(key_col).isNotNull()).distinct()
    found = counters.select(F.col(counter_key).alias(key_col), F.col(value_col).alias("_value"))
    return wanted.join(found, key_col, "left").select(key_col, F.coalesce("_value", F.lit(0)).cast("bigint").alias(value_col))
