"""Exact nearest vectors by inner product, from posting lists that are read in order of impact."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from logtide.operators.tables import stored
from logtide.session import read_table

#: Vectors in one index, queries sent to it together, and queries that read its postings at once.
INDEXED, SENT, AT_ONCE = 4096, 4096, 128
#: Impacts are quantised in steps of this share of the vectors' typical component.
STEP = 0.25
#: Reading stops once so few vectors per query can still be among the best.
FEW = 32

#: The same by comparing every query with every vector.
NEAREST_VECTORS_SQL = """
WITH scaled AS (
    SELECT vec_id, list_transform(embedding, lambda x: CAST(floor(256 * CAST(x AS DOUBLE)) AS BIGINT)) AS v
    FROM embeddings
    WHERE embedding IS NOT NULL AND len(list_filter(embedding, lambda x: x IS NULL OR NOT isfinite(x))) = 0
), scored AS (
    SELECT q.vec_id AS query_id, c.vec_id, CAST(list_sum(list_transform(list_zip(q.v, c.v), lambda p: p[1] * p[2])) AS BIGINT) AS score
    FROM scaled q JOIN scaled c ON q.vec_id % 50 = 0 AND q.vec_id <> c.vec_id
)
SELECT query_id, CAST(row_number() OVER best AS INTEGER) AS rank, vec_id, score
FROM scored
WINDOW best AS (PARTITION BY query_id ORDER BY score DESC, vec_id)
QUALIFY row_number() OVER best <= 5
"""


def posting_segments(values: np.ndarray) -> Iterator[tuple[list[tuple[int, float, np.ndarray]], np.ndarray]]:
    """The postings of the rows of ``values`` by falling impact.

    Yields for each quantised impact its segments (component, signed impact,
    rows) and how long the part of each row is that the segments so far leave
    out.  The lowest impact, that of components near zero, has no segments.
    """
    size = np.abs(values).astype(float)
    step = max(1.0, STEP * float(np.sqrt((size**2).mean())))
    impact = (size // step).astype(np.int64)
    row, component = np.nonzero(impact)
    value = values[row, component]
    level = impact[row, component]
    order = np.lexsort((row, value < 0, component, -level))
    row, component, value, level = row[order], component[order], value[order], level[order]
    left_out = (size**2).sum(axis=1)
    new = np.flatnonzero(np.diff(level, prepend=-1))
    for start, end in zip(new, [*new[1:], len(level)], strict=True):
        middle = (level[start] + 0.5) * step
        cuts = start + np.flatnonzero(np.diff(component[start:end] * 2 + (value[start:end] < 0), prepend=-1))
        segments = [(component[a], middle if value[a] > 0 else -middle, row[a:b]) for a, b in zip(cuts, [*cuts[1:], end], strict=True)]
        known = np.abs(value[start:end]).astype(float)
        left_out = left_out - np.bincount(row[start:end], known**2 - (known - middle) ** 2, len(values))
        yield segments, np.sqrt(np.maximum(left_out, 0))


def possible_members(index: list, length: np.ndarray, queries: np.ndarray, own: np.ndarray, k: int) -> tuple[np.ndarray, int]:
    """Which rows (down) can be among the best ``k`` of which queries (across), and how many impacts were read to know.

    Segments are read by falling impact and add to the scores of their rows.
    What is left out of a row and of its score is bounded by the lengths of
    query and rest (Cauchy-Schwarz); a row is out when its highest possible
    score is below the lowest possible ones of ``k`` others.  Reading stops
    when that leaves a few rows for each query, or at the end.
    """
    weights, reach = queries.T.astype(float).copy(), np.sqrt((queries.astype(float) ** 2).sum(axis=1))
    scores = np.zeros((len(length), len(queries)))
    hidden = (own[own >= 0], np.flatnonzero(own >= 0))

    def possible(rest: np.ndarray) -> np.ndarray:
        doubt = np.outer(rest, reach) * (1 + 1e-9) + 1e-3
        lowest = scores - doubt
        lowest[hidden] = -np.inf
        enough = np.partition(lowest, len(length) - k, axis=0)[len(length) - k] if len(length) >= k else -np.inf
        may = scores + doubt >= enough
        may[hidden] = False
        return may

    checked, rest = length.mean(), length
    for read, (segments, rest) in enumerate(index, 1):
        for component, impact, rows in segments:
            scores[rows] += weights[component] * impact
        # A test costs as much as many segments, so it waits until half as much is left out as at the last.
        if rest.mean() < checked / 2:
            checked, may = rest.mean(), possible(rest)
            if may.sum() <= FEW * len(queries):
                return may, read
    return possible(rest), len(index)


def best_of_block(values: np.ndarray, queries: np.ndarray, own: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The ``k`` rows of ``values`` with the highest inner products for each query: (query, row, score).

    ``own`` is the row that a query must not find, or -1.  Equal scores go to
    the smaller row.  Rows that can be among the best are scored exactly.
    """
    index = list(posting_segments(values))
    length = np.sqrt((values.astype(float) ** 2).sum(axis=1))
    found = []
    for at in range(0, len(queries), AT_ONCE):
        part = queries[at : at + AT_ONCE]
        row, query = np.nonzero(possible_members(index, length, part, own[at : at + AT_ONCE], k)[0])
        exact = np.concatenate([np.zeros(0, np.int64), *((values[row[i : i + 65536]] * part[query[i : i + 65536]]).sum(axis=1) for i in range(0, len(row), 65536))])
        order = np.lexsort((row, -exact, query))
        query, row, exact = query[order], row[order], exact[order]
        place = np.arange(len(query)) - np.searchsorted(query, query)
        found.append((query[place < k] + at, row[place < k], exact[place < k]))
    return tuple(np.concatenate(x) for x in zip(*found, strict=True))


def nearest_vectors(vectors: DataFrame, is_query: Column, k: int = 5, scale: float = 256, id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """The ``k`` rows with the highest scores for each row that ``is_query`` holds for: ``query_id``, ``rank``, id, ``score``.

    Components count as ``floor(scale * component)``, a score is the inner
    product of these whole numbers, and equal scores go to the smaller id.  A row never finds
    itself, but another row with its id.  A query with fewer than ``k`` others
    gets them all.  Rows take no part whose id or vector is null, whose vector
    is empty or holds a null or a value that isn't finite, or is so long that a
    score could exceed 64 bits.  Only vectors of equal dimension are compared.

    Rows are dealt into blocks that are indexed apart, and queries are sent to
    each block in groups, so a task holds one block and one group however many
    there are.  Each returns the best of its block.
    """
    scaled = F.transform(F.col(vector_col), lambda x: x.cast("double") * scale)
    square = F.aggregate(scaled, F.lit(0.0), lambda total, x: total + x * x)
    # A null or NaN in the vector makes the sum null or NaN, and NaN is above any number.
    rows = vectors.select(F.col(id_col).alias("id"), F.coalesce(is_query, F.lit(False)).alias("asks"), F.when((F.size(scaled) > 0) & (square < 2.0**62), F.transform(scaled, lambda x: F.floor(x))).alias("v"))
    rows = stored(rows.where("id IS NOT NULL AND v IS NOT NULL").withColumn("row", F.monotonically_increasing_id()), "scaled-vectors")
    sizes = rows.groupBy(F.size("v").alias("d")).agg(F.count(F.lit(1)).alias("n"), F.count_if("asks").alias("asked"))
    # One line for each dimension that occurs: how many blocks of vectors and groups of queries it has.
    dealt = rows.withColumn("d", F.size("v")).join(F.broadcast(sizes), "d")
    blocks, groups = F.ceil(F.col("n") / INDEXED), F.ceil(F.col("asked") / SENT)

    def one_of(many: Column, seed: int) -> Column:
        return F.pmod(F.xxhash64(F.lit(seed), "row"), many)

    indexed = dealt.where("asked > 0").withColumn("block", one_of(blocks, 1)).withColumn("group", F.explode(F.sequence(F.lit(0).cast("long"), groups - 1)))
    asked = dealt.where("asks").withColumn("group", one_of(groups, 2)).withColumn("block", F.explode(F.sequence(F.lit(0).cast("long"), blocks - 1)))
    kind = vectors.schema[id_col].dataType.simpleString()

    def search(both: pd.DataFrame) -> pd.DataFrame:
        block, group = both[~both["asks"]], both[both["asks"]]
        if block.empty or group.empty:
            return pd.DataFrame({"query_row": [], "query_id": [], "id": [], "score": []})
        block = block.sort_values(["id", "row"], ignore_index=True)
        own = pd.Series(block.index, index=block["row"]).reindex(group["row"]).fillna(-1).to_numpy(int)
        query, row, score = best_of_block(np.stack(block["v"]), np.stack(group["v"]), own, k)
        return pd.DataFrame({"query_row": group["row"].to_numpy()[query], "query_id": group["id"].to_numpy()[query], "id": block["id"].to_numpy()[row], "score": score})

    keys = ["d", "block", "group"]
    sent = indexed.select(*keys, "row", "id", "v", F.lit(False).alias("asks")).union(asked.select(*keys, "row", "id", "v", F.lit(True)))
    found = sent.groupBy(keys).applyInPandas(search, f"query_row long, query_id {kind}, id {kind}, score long")
    best = Window.partitionBy("query_row").orderBy(F.desc("score"), "id")
    return found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k).select("query_id", "rank", F.col("id").alias(id_col), "score")


def nearest_vectors_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five nearest of all ``embeddings`` for every fiftieth id."""
    return nearest_vectors(read_table(spark, tables_dir, "embeddings"), F.col("vec_id") % 50 == 0)
