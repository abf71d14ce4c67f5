"""Text lines to words and word counts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logtide.functions.text import tokenize
from logtide.session import read_table


def lines_once(lines: DataFrame) -> DataFrame:
    """One row per line id: rows sharing an id are copies of one received line, so equal rows collapse."""
    return lines.distinct()


def words_of(lines: DataFrame, value: str = "value", keep=()) -> DataFrame:
    """One row per word occurrence, with the ``keep`` columns of its line."""
    return lines.select(*keep, F.explode(tokenize(value)).alias("word"))


def count_words(words: DataFrame, keys=(), count_name: str = "count") -> DataFrame:
    """Occurrences per (keys..., word); partial counts combine before the shuffle."""
    return words.groupBy(*keys, "word").agg(F.count(F.lit(1)).alias(count_name))


def tokenize_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each distinct line's words: (line_id, words)."""
    lines = lines_once(read_table(spark, tables_dir, "text_lines").select("line_id", "value"))
    return lines.select("line_id", tokenize("value").alias("words"))


def word_count_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Occurrences of every word over all distinct lines."""
    lines = lines_once(read_table(spark, tables_dir, "text_lines").select("line_id", "value"))
    return count_words(words_of(lines))


#: DuckDB check of :func:`tokenize_from_tables`: words of each distinct line.
TOKENIZE_SQL = """
WITH lines AS (SELECT DISTINCT ON (line_id) line_id, value FROM text_lines)
SELECT line_id,
       CASE WHEN value = '' THEN ['']
            WHEN rtrim(value, ' ') = '' THEN []::VARCHAR[]
            ELSE string_split(rtrim(value, ' '), ' ') END AS words
FROM lines
"""

#: DuckDB check of :func:`word_count_from_tables`: occurrences of each word over distinct lines.
WORD_COUNT_SQL = f"""
WITH tokens AS ({TOKENIZE_SQL})
SELECT word, count(*) AS count FROM (SELECT unnest(words) AS word FROM tokens) GROUP BY word
"""

#: DuckDB check of the per-interval word counts (5-second intervals of arrival).
INTERVAL_WORD_COUNT_SQL = """
WITH lines AS (SELECT DISTINCT ON (line_id) line_id, value, arrived FROM text_lines),
w AS (
  SELECT to_timestamp(floor(epoch(arrived) / 5) * 5) AS batch_start,
    unnest(CASE WHEN value = '' THEN [''] WHEN rtrim(value, ' ') = '' THEN []::VARCHAR[]
                ELSE string_split(rtrim(value, ' '), ' ') END) AS word
  FROM lines
)
SELECT batch_start, word, count(*) AS count, count(*) AS total, count(*) AS wordcount FROM w GROUP BY 1, 2
"""

#: DuckDB check of the running totals emitted after each interval for its own words.
WORD_TOTAL_UPDATES_SQL = f"""
SELECT batch_start, word, CAST(sum(count) OVER (PARTITION BY word ORDER BY batch_start) AS BIGINT) AS count
FROM ({INTERVAL_WORD_COUNT_SQL})
"""

#: DuckDB check of the per-file word counts of landed text files.
FILE_WORD_COUNT_SQL = """
WITH lines AS (SELECT DISTINCT ON (line_id) line_id, file_name, value FROM text_lines),
w AS (
  SELECT file_name, unnest(CASE WHEN value = '' THEN [''] WHEN rtrim(value, ' ') = '' THEN []::VARCHAR[]
                ELSE string_split(rtrim(value, ' '), ' ') END) AS word
  FROM lines
)
SELECT file_name, word, count(*) AS count FROM w GROUP BY 1, 2
"""

#: DuckDB check of the per-interval word counts of agent bodies (edge-trimmed before splitting).
AGENT_WORD_COUNT_SQL = """
WITH lines AS (
  SELECT DISTINCT ON (line_id) line_id, arrived,
    trim(value, """ + " || ".join(f"chr({code})" for code in range(0x21)) + """) AS value
  FROM text_lines
),
w AS (
  SELECT to_timestamp(floor(epoch(arrived) / 5) * 5) AS batch_start,
    unnest(CASE WHEN value = '' THEN [''] WHEN rtrim(value, ' ') = '' THEN []::VARCHAR[]
                ELSE string_split(rtrim(value, ' '), ' ') END) AS word
  FROM lines
)
SELECT batch_start, word, count(*) AS count FROM w GROUP BY 1, 2
"""


def word_count_sql(spark: SparkSession, lines: DataFrame, view: str = "words") -> DataFrame:
    """Word totals through SQL: the words are registered as a view and counted with ``GROUP BY``."""
    words_of(lines_once(lines)).createOrReplaceTempView(view)
    return spark.sql(f"SELECT word, count(*) AS total FROM {view} GROUP BY word")


def word_count_sql_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Occurrences of every word over all distinct lines, counted by SQL over a view."""
    return word_count_sql(spark, read_table(spark, tables_dir, "text_lines").select("line_id", "value"))


#: DuckDB check of :func:`word_count_sql_from_tables`.
WORD_TOTAL_SQL = f"SELECT word, count AS total FROM ({WORD_COUNT_SQL})"
