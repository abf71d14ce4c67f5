"""A table of every primitive type, stored pre-split into buckets by its key.

The records derive from an integer column of a stored table (the write
sequence of the cell-write log), so the table grows with that log.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from logtide.functions.records import format_records
from logtide.operators.tables import bucketed_table
from logtide.session import new_run_dir, read_table

#: Buckets that the all-types table is split into unless more are asked for; a large table needs one per 100-200 MB.
ALL_TYPES_BUCKETS = 5


def format_records_from_tables(spark: SparkSession, tables_dir: str, tag: str = "source") -> DataFrame:
    """One all-types record per write of the cell-write log, keyed by its sequence number."""
    return format_records(read_table(spark, tables_dir, "cell_puts").select("seq"), "seq", tag)


def bucketed_table_sink_from_tables(spark: SparkSession, tables_dir: str, name: str = "all_types", buckets: int = ALL_TYPES_BUCKETS) -> DataFrame:
    """Store the all-types records as a table bucketed (and sorted) by key; read it back by name."""
    records = format_records_from_tables(spark, tables_dir)
    return bucketed_table(records, name, new_run_dir(spark, name), "col0", buckets)


#: DuckDB check of the all-types records (narrowing wraps around as two's complement).
ALL_TYPES_SQL = """
SELECT printf('row%03d', seq) AS col0, seq % 2 = 0 AS col1, CAST(seq AS DOUBLE) AS col2, CAST(seq AS FLOAT) AS col3,
  CAST(CASE WHEN (seq % 4294967296 + 4294967296) % 4294967296 >= 2147483648
            THEN (seq % 4294967296 + 4294967296) % 4294967296 - 4294967296
            ELSE (seq % 4294967296 + 4294967296) % 4294967296 END AS INTEGER) AS col4,
  seq AS col5,
  CAST(CASE WHEN (seq % 65536 + 65536) % 65536 >= 32768 THEN (seq % 65536 + 65536) % 65536 - 65536
            ELSE (seq % 65536 + 65536) % 65536 END AS SMALLINT) AS col6,
  'String' || CAST(seq AS VARCHAR) || ': source' AS col7,
  CAST(CASE WHEN (seq % 256 + 256) % 256 >= 128 THEN (seq % 256 + 256) % 256 - 256
            ELSE (seq % 256 + 256) % 256 END AS TINYINT) AS col8
FROM cell_puts
"""
