"""Exact duplicates: frequent texts are settled where they lie, the others by a shuffle of digests."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logtide.llm.common import WHITE_SPACE, whole_text
from logtide.operators.tables import stored
from logtide.session import read_table


def exact_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", support: float = 0.001) -> DataFrame:
    """One row per input row: id, ``keep_id``, ``group_size``, ``kept``, ``text_sha256``.

    Texts are equal when they agree after each run of ASCII white space is
    read as one space; a null text is empty.  Of equal texts the smallest id
    stays.  Rows that share an id as well all stay, and a null id only stays
    in a group that has no other.

    A Misra-Gries pass over the digests names every digest held by more than
    ``support`` of the rows, and at most ``1 / support`` digests in all.  Their
    exact counts and winners are broadcast (so at most ``1 / support`` rows),
    which keeps the largest groups out of the shuffle that resolves the rest.
    """
    digests = stored(
        docs.select(
            F.col(id_col).alias("_id"),
            F.sha2(F.regexp_replace(whole_text(text_col), WHITE_SPACE, " "), 256).alias("_sha"),
        ),
        "text-digests",
    )
    winner = (F.min("_id").alias("_keep"), F.count(F.lit(1)).alias("_size"))
    frequent = digests.freqItems(["_sha"], support).select(F.explode("_sha_freqItems").alias("_sha"))
    heavy = F.broadcast(digests.join(F.broadcast(frequent), "_sha").groupBy("_sha").agg(*winner))
    settled = digests.join(heavy, "_sha")
    rest = digests.join(heavy, "_sha", "left_anti")
    repeated = rest.groupBy("_sha").agg(*winner).where("_size > 1")
    others = rest.join(repeated, "_sha", "left").select(
        "_sha", "_id", F.when(F.col("_size").isNull(), F.col("_id")).otherwise(F.col("_keep")).alias("_keep"), F.coalesce("_size", F.lit(1)).alias("_size")
    )
    return settled.unionByName(others).select(
        F.col("_id").alias(id_col),
        F.col("_keep").alias("keep_id"),
        F.col("_size").cast("long").alias("group_size"),
        F.col("_id").eqNullSafe(F.col("_keep")).alias("kept"),
        F.col("_sha").alias("text_sha256"),
    )


def exact_duplicates_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Duplicate groups over the whole ``documents`` table."""
    return exact_duplicates(read_table(spark, tables_dir, "documents"))


#: The same result, stated as SQL.
EXACT_DUPLICATES_SQL = r"""
WITH d AS (
  SELECT doc_id, sha256(regexp_replace(coalesce(text, ''), '[\x20\x09-\x0D]+', ' ', 'g')) AS text_sha256 FROM documents
)
SELECT doc_id, min(doc_id) OVER w AS keep_id, count(*) OVER w AS group_size,
       doc_id = min(doc_id) OVER w AS kept, text_sha256
FROM d WINDOW w AS (PARTITION BY text_sha256)
"""
