"""Lines that many documents share: each keeps its place in one document only."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from logtide.llm.common import WHITE_SPACE_CHARS, lower_ascii, whole_text
from logtide.operators.tables import stored
from logtide.session import read_table


def _keys(text: Column, min_chars: int) -> Column:
    """Per line a 128-bit hash of its key, or null where the key is shorter than ``min_chars``."""

    def key(line: Column) -> Column:
        return F.btrim(line, F.lit(WHITE_SPACE_CHARS))

    def hashed(k: Column) -> Column:
        return F.when(F.char_length(k) >= min_chars, F.struct(F.xxhash64(k).alias("a"), F.xxhash64(F.lit(1), k).alias("b")))

    return F.transform(F.transform(F.split(lower_ascii(text), "\n", -1), key), hashed)


def drop_shared_lines(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", min_chars: int = 10, min_docs: int = 2) -> DataFrame:
    """Every row of ``docs`` with its text rebuilt, plus ``n_lines`` and ``n_dropped``
    (which replace columns of those names).

    A line's key is the line without ASCII white space at its ends, A-Z in
    lower case.  Keys of ``min_chars`` code points or more that occur in
    ``min_docs`` documents or more lose all their lines except in the document
    with the smallest id.  The other lines stay in order.  A null or empty text
    is one empty line.  Rows that share an id are one document when counting;
    rows without an id keep all their lines and count for none.

    Only hashes and positions are shuffled to find the lines; the texts move
    once, to meet the positions they lose.
    """
    ids = docs.select(F.col(id_col).alias("_id"), whole_text(text_col).alias("_text"))
    held = ids.select("_id", F.explode(F.array_distinct(_keys(F.col("_text"), min_chars))).alias("_k")).where("_k IS NOT NULL")
    shared = stored(
        held.groupBy(F.col("_k.a").alias("_a"), F.col("_k.b").alias("_b"))
        .agg(F.count_distinct("_id").alias("_docs"), F.min("_id").alias("_keeper"))
        .where(F.col("_docs") >= min_docs)
        .select("_a", "_b", "_keeper"),
        "shared-lines",
    )
    lines = ids.select("_id", F.xxhash64("_text").alias("_h"), F.posexplode(_keys(F.col("_text"), min_chars)).alias("_pos", "_k")).where("_k IS NOT NULL")
    lost = (
        lines.select("_id", "_h", "_pos", F.col("_k.a").alias("_a"), F.col("_k.b").alias("_b"))
        .join(shared, ["_a", "_b"])
        .where("_id <> _keeper")
        .groupBy("_id", "_h")
        .agg(F.collect_set("_pos").alias("_lost"))
    )
    others = [c for c in docs.columns if c not in (text_col, "n_lines", "n_dropped")]
    whole = docs.select(
        F.struct(*[F.col(f"`{c}`") for c in others]).alias("_row"),
        F.col(id_col).alias("_id"),
        F.xxhash64(whole_text(text_col)).alias("_h"),
        F.split(whole_text(text_col), "\n", -1).alias("_lines"),
    )
    none = F.array().cast("array<int>")
    placed = whole.join(lost, ["_id", "_h"], "left").withColumn("_lost", F.coalesce("_lost", none))
    stay = F.array_except(F.sequence(F.lit(0), F.size("_lines") - 1), F.col("_lost"))
    text = F.when(F.size("_lost") == 0, F.array_join("_lines", "\n")).otherwise(F.array_join(F.transform(stay, lambda i: F.get(F.col("_lines"), i)), "\n"))
    columns = [text.alias(c) if c == text_col else F.col("_row").getField(c).alias(c) for c in docs.columns if c == text_col or c in others]
    return placed.select(*columns, F.size("_lines").cast("long").alias("n_lines"), F.size("_lost").cast("long").alias("n_dropped"))


def shared_lines_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lines and dropped lines per document, with the digest of what is left of its text."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    return drop_shared_lines(docs).select("doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256"))


#: The same result, stated as SQL.
SHARED_LINES_SQL = r"""
WITH lines AS (
  SELECT doc_id, unnest(string_split(coalesce(text, ''), chr(10))) AS line,
         generate_subscripts(string_split(coalesce(text, ''), chr(10)), 1) AS pos
  FROM documents
), keyed AS (
  SELECT *, translate(trim(line, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)),
                      'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS key FROM lines
), shared AS (
  SELECT key, min(doc_id) AS keeper FROM keyed WHERE length(key) >= 10 GROUP BY key HAVING count(DISTINCT doc_id) >= 2
)
SELECT doc_id, count(*) AS n_lines, count(*) FILTER (WHERE doc_id <> keeper) AS n_dropped,
       sha256(coalesce(string_agg(line, chr(10) ORDER BY pos) FILTER (WHERE keeper IS NULL OR doc_id = keeper), '')) AS kept_sha256
FROM keyed LEFT JOIN shared USING (key) GROUP BY doc_id
"""
