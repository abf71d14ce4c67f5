"""Visit lines filtered against a static blacklist of names.

A visit line is ``yyyyMMdd,name[,...]``.  Lines whose name is blacklisted are
dropped; the others are kept whole.  Names match exactly (case, spaces and
Unicode matter).  Lines with fewer than two fields are returned separately.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logtide.functions.text import split_keep_inner
from logtide.operators.joins import anti_join_on
from logtide.plans.words import lines_once
from logtide.session import read_table


def with_visit_name(lines: DataFrame, value: str = "value") -> DataFrame:
    """Add ``name`` (second comma field, verbatim) and ``malformed`` (fewer than two fields)."""
    fields = split_keep_inner(F.col(value), ",")
    return lines.withColumn("_fields", fields).select(
        "*",
        F.get(F.col("_fields"), 1).alias("name"),
        (F.col(value).isNull() | (F.size("_fields") < 2)).alias("malformed"),
    ).drop("_fields")


def filter_blacklisted(lines: DataFrame, blacklist: DataFrame, value: str = "value", *, prepared: bool = False) -> tuple[DataFrame, DataFrame]:
    """Split visit lines into (kept, malformed); kept lines are whole and not blacklisted.

    The blacklist is de-duplicated, stripped of nulls and broadcast when its
    size allows; beyond that the join shuffles both sides on the name.  With
    ``prepared`` the blacklist is already the output of
    :func:`logtide.operators.joins.distinct_keys` on ``name``.
    """
    named = with_visit_name(lines, value)
    good = named.where(~F.col("malformed"))
    kept = anti_join_on(good, blacklist, "name", "name", prepared=prepared).drop("name", "malformed")
    malformed = named.where(F.col("malformed")).drop("name", "malformed")
    return kept, malformed


def blacklist_filter_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Visit lines kept after the blacklist: (line_id, value), one per line id."""
    lines = lines_once(read_table(spark, tables_dir, "name_lines").select("line_id", "value"))
    blacklist = read_table(spark, tables_dir, "blacklist_names")
    kept, _ = filter_blacklisted(lines, blacklist)
    return kept


def blacklist_malformed_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Visit lines with fewer than two fields: (line_id, value)."""
    lines = lines_once(read_table(spark, tables_dir, "name_lines").select("line_id", "value"))
    _, malformed = filter_blacklisted(lines, read_table(spark, tables_dir, "blacklist_names"))
    return malformed


#: DuckDB check of :func:`blacklist_filter_from_tables`: kept well-formed lines, one per line id.
BLACKLIST_FILTER_SQL = """
WITH lines AS (SELECT DISTINCT ON (line_id) line_id, value FROM name_lines),
f AS (
  SELECT line_id, value,
    CASE WHEN value = '' THEN [''] WHEN rtrim(value, ',') = '' THEN []::VARCHAR[]
         ELSE string_split(rtrim(value, ','), ',') END AS fields
  FROM lines WHERE value IS NOT NULL
)
SELECT line_id, value FROM f
WHERE len(fields) >= 2 AND fields[2] NOT IN (SELECT name FROM blacklist_names WHERE name IS NOT NULL)
"""
