"""Session-level helpers: where jobs keep their files.

Jobs that write intermediate tables, stream checkpoints or counter deltas put
them under the shared folder that the cluster names in ``spark.checkpoint.dir``.
A machine-local temporary folder would vanish with the executor that wrote it.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession


def shared_dir(spark: SparkSession) -> str:
    """Return the cluster's shared folder (``spark.checkpoint.dir``).

    Reads the setting from the running session, then the folder given to
    ``SparkContext.setCheckpointDir``, then falls back to a folder inside the
    session's table warehouse (``spark.sql.warehouse.dir``), which is shared
    storage wherever tables are.
    """
    sc = spark.sparkContext
    configured = sc.getConf().get("spark.checkpoint.dir", None)
    if configured:
        return configured.rstrip("/")
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    # Without a checkpoint folder, work files go beside the session's tables.
    warehouse = spark.conf.get("spark.sql.warehouse.dir", None)
    if warehouse:
        return warehouse.rstrip("/") + "/_logtide_work"
    raise RuntimeError("spark.checkpoint.dir is not set; point it at a folder every executor can reach")


def new_run_dir(spark: SparkSession, name: str) -> str:
    """A fresh, uniquely named folder under the shared folder for one run of ``name``."""
    return f"{shared_dir(spark)}/{name}-{uuid.uuid4().hex[:12]}"


def table_path(tables_dir: str, name: str) -> str:
    """Path of table ``name`` stored as ``<name>.parquet`` inside ``tables_dir``."""
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str):
    """Read one stored Parquet table by name."""
    return spark.read.parquet(table_path(tables_dir, name))
