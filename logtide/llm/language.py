"""Language of a text: the nearest of several centroids that each language has learned."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from logtide.llm.common import split_by_crc, whole_text
from logtide.operators.tables import stored
from logtide.session import read_table

#: Hashed byte trigrams: 2 ** BITS counters.
BITS = 12
#: Texts are counted in pieces of this many bytes, so one very long text needs no more memory than a batch.
PIECE = 1 << 22
#: Vectors that are compared at once.
ROWS = 256
#: Texts are classed by how many different trigrams they have: two classes for each doubling.
CLASSES = 2 * BITS + 1
#: A limit is this share of the cosine that all but a hundredth of the learned texts reach; it takes so many texts to learn one.
SHARE, LEAST_TEXTS = 0.8, 20


#: Bytes that are no part of a letter count as a space.
LETTERS = bytes(b if b >= 128 or chr(b).isalpha() else 32 for b in range(256))


def trigram_counts(text: str) -> np.ndarray:
    """How often each hashed byte trigram of the letters and word breaks occurs in the whole text."""
    raw = np.frombuffer(f" {text} ".lower().encode("utf-8", "replace").translate(LETTERS), np.uint8)
    counts = np.zeros(1 << BITS, np.int64)
    for start in range(0, len(raw), PIECE):
        b = raw[max(0, start - 2) : start + PIECE].astype(np.uint32)
        b = b[np.append(True, (b[1:] != 32) | (b[:-1] != 32))]
        code = (b[:-2] << np.uint32(16)) | (b[1:-1] << np.uint32(8)) | b[2:]
        counts += np.bincount((code * np.uint32(2654435761)) >> np.uint32(32 - BITS), minlength=1 << BITS)
    return counts


def vectors(texts: pd.Series, idf: np.ndarray | None = None) -> np.ndarray:
    """One row per text: damped counts, weighted by ``idf`` if given, of length one."""
    x = np.log1p(np.stack([trigram_counts(t) for t in texts]).astype(np.float32))
    if idf is not None:
        x *= idf
    return x / np.maximum(np.linalg.norm(x, axis=1, keepdims=True), 1e-12)


def classes_of(x: np.ndarray) -> np.ndarray:
    """The class of each vector's text."""
    return (2 * np.log2(np.maximum(np.count_nonzero(x, axis=1), 1))).astype(np.int64)


def least_cosines(texts: pd.Series, idf: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    """Per centroid and class, the cosine below which a text is unlike those the centroids were learned from.

    Every text also teaches by its beginnings of each length, so short classes
    are learned from long texts too.  A centroid with too few texts of a class
    takes the limit of all centroids together, and a class with too few that of
    the class before it; 0 where there is none.
    """
    near, kind, score = [], [], []
    for size in (*(1 << i for i in range(4, 16)), None):
        own = [t[:size] for t in texts if size is None or len(t) > size]
        for i in range(0, len(own), ROWS):
            x = vectors(own[i : i + ROWS], idf)
            cosines = x @ centroids.T
            near.append(np.argmax(cosines, axis=1))
            score.append(np.max(cosines, axis=1))
            kind.append(classes_of(x))
    near, kind, score = np.concatenate(near), np.concatenate(kind), np.concatenate(score)
    limits = np.zeros((len(centroids), CLASSES), np.float32)
    for c in range(CLASSES):
        every = score[kind == c]
        for j in range(len(centroids)):
            own = score[(kind == c) & (near == j)]
            known = own if len(own) >= LEAST_TEXTS else every
            limits[j, c] = SHARE * np.quantile(known, 0.01) if len(known) >= LEAST_TEXTS else limits[j, c - 1] if c else 0
    return limits


def cluster(x: np.ndarray, k: int, steps: int = 10) -> np.ndarray:
    """Centroids of unit length from spherical k-means, started from rows far from each other."""
    chosen = [0]
    near = x @ x[0]
    while len(chosen) < min(k, len(x)):
        chosen.append(int(np.argmin(near)))
        near = np.maximum(near, x @ x[chosen[-1]])
    c = x[chosen]
    for _ in range(steps):
        own = np.argmax(x @ c.T, axis=1)
        c = np.stack([x[own == j].sum(axis=0) if (own == j).any() else c[j] for j in range(len(c))])
        c /= np.maximum(np.linalg.norm(c, axis=1, keepdims=True), 1e-12)
    return c


def learn_centroids(labelled: DataFrame, id_col: str, text_col: str, lang_col: str, max_rows: int = 1000, k: int = 4) -> tuple[np.ndarray, list[str], np.ndarray, np.ndarray]:
    """Inverse document frequencies, and per centroid its language, vector and least cosines.

    Learns from about ``max_rows`` rows of each language (all of them where
    there are fewer), picked by a hash of the id, and never from more than
    twice that.  Each language is clustered in a task of its own; only the
    ``k`` centroids of each come to the driver.
    """
    sizes = labelled.groupBy(F.col(lang_col).alias("_lang")).agg(F.count(F.lit(1)).alias("_n"))
    share = F.pmod(F.xxhash64(F.col(id_col)), F.lit(1_000_000)) / 1_000_000
    sample = stored(
        labelled.select(F.col(lang_col).alias("_lang"), whole_text(text_col).alias("_text"), share.alias("_share"))
        .join(F.broadcast(sizes), "_lang")
        .where(F.col("_share") * F.col("_n") < max_rows)
        .select("_lang", "_text", "_share"),
        "language-sample",
    )

    def occurrences(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        seen, rows = np.zeros(1 << BITS, np.int64), 0
        for batch in batches:
            for text in batch["_text"]:
                seen += trigram_counts(text) > 0
                rows += 1
        yield pd.DataFrame({"seen": [seen.tolist()], "n": [rows]})

    parts = sample.select("_text").coalesce(32).mapInPandas(occurrences, "seen array<long>, n long").collect()
    n = sum(p["n"] for p in parts)
    seen = np.sum([p["seen"] for p in parts], axis=0) if parts else np.zeros(1 << BITS)
    idf = np.log((1 + n) / (1 + seen)).astype(np.float32) + 1

    def centroids(group: pd.DataFrame) -> pd.DataFrame:
        rows = group.sort_values(["_share", "_text"]).head(2 * max_rows)
        found = cluster(vectors(rows["_text"], idf), k)
        return pd.DataFrame({"lang": rows["_lang"].iloc[0], "centroid": found.tolist(), "least": least_cosines(rows["_text"], idf, found).tolist()})

    found = sample.groupBy("_lang").applyInPandas(centroids, "lang string, centroid array<float>, least array<float>").collect()
    found.sort(key=lambda r: (r["lang"], r["centroid"]))
    return idf, [r["lang"] for r in found], *(np.array([r[c] for r in found], np.float32).reshape(len(found), n) for c, n in (("centroid", 1 << BITS), ("least", CLASSES)))


def identify_language(
    docs: DataFrame,
    learn_from: Column,
    id_col: str = "doc_id",
    text_col: str = "text",
    lang_col: str = "lang",
    min_cosine: float = 0.05,
) -> DataFrame:
    """Every row of ``docs`` with ``lang_pred``, ``score`` and ``rejected``.

    Learns from the rows where ``learn_from`` holds and the language is known.
    ``lang_pred`` is the language of the nearest centroid and ``score`` the
    cosine to it (0 to 1; equal cosines go to the first language in order).  A
    null text, or one without a letter, is ``und`` with score 0, as is every
    text when there was nothing to learn from.  ``rejected`` marks these and
    the texts whose cosine is below ``min_cosine`` or below what the labelled
    texts near the same centroid, with as many different trigrams, reach.  Whole texts are
    read, and only the text decides.  Columns of these three names are replaced.
    """
    labelled = docs.where(learn_from & F.col(lang_col).isNotNull())
    idf, langs, centroids, least = learn_centroids(labelled, id_col, text_col, lang_col)
    own = [c for c in docs.columns if c not in ("lang_pred", "score", "rejected")]
    readable = F.coalesce(F.col(text_col).rlike(r"\p{L}"), F.lit(False))

    @F.pandas_udf("lang_pred string, score double, unlike boolean")
    def nearest(texts: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for batch in texts:
            names, scores, unlike = np.full(len(batch), "und", object), np.zeros(len(batch)), np.ones(len(batch), bool)
            known = np.flatnonzero(batch.notna()) if langs else []
            for i in range(0, len(known), ROWS):
                at = known[i : i + ROWS]
                x = vectors(batch.iloc[at], idf)
                cosines = x @ centroids.T
                best = np.argmax(cosines, axis=1)
                names[at] = np.array(langs, object)[best]
                scores[at] = np.clip(cosines[np.arange(len(at)), best], 0, 1)
                unlike[at] = scores[at] < np.maximum(least[best, classes_of(x)], min_cosine)
            yield pd.DataFrame({"lang_pred": names, "score": scores, "unlike": unlike})

    found = docs.select(*[F.col(f"`{c}`") for c in own], nearest(F.when(readable, F.col(text_col))).alias("_found"))
    return found.select(
        *[F.col(f"`{c}`") for c in own],
        F.col("_found.lang_pred").alias("lang_pred"),
        F.col("_found.score").alias("score"),
        F.col("_found.unlike").alias("rejected"),
    )


def languages_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Predicted language of every whole text of ``documents``, a quarter of which is held out from learning."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text", "lang")
    held_out = split_by_crc("doc_id", 4, 2)
    return identify_language(docs, ~held_out).select("doc_id", held_out.alias("held_out"), "lang_pred", "score", "rejected")
