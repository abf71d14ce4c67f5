"""Passages that occur more than once in the corpus: all bytes but those of the first occurrence go."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logtide.llm.common import whole_text
from logtide.llm.shingles import BYTE_CODES, FACTOR, mix
from logtide.operators.tables import stored
from logtide.session import read_table

#: Bytes of a string that counts as a repeat, and of the strings that tell where to look.
LENGTH, ANCHOR = 100, 32
#: Bytes that are searched for anchors at once, and bytes whose suffixes are sorted at once.
PIECE, SORTED = 1 << 21, 1 << 19
STARTS = LENGTH - ANCHOR + 1


def anchors(raw: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Where strings of ``LENGTH`` bytes are anchored: hash, place, first and last start that choose it.

    Each string's anchor is the leftmost of its ``ANCHOR``-byte parts with the
    smallest hash, so equal strings have equal anchors at the same distance.
    """
    n = len(raw) - ANCHOR + 1
    power, inverse = np.full(len(raw), FACTOR, np.uint64), np.full(n, pow(FACTOR, -1, 1 << 64), np.uint64)
    power[0] = inverse[0] = 1
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(BYTE_CODES[raw] * np.cumprod(power), dtype=np.uint64)])
    hashes = mix((sums[ANCHOR:] - sums[:n]) * np.cumprod(inverse))
    low = (hashes >> np.uint64(24) << np.uint64(24)) | np.arange(n, dtype=np.uint64)
    width = 1
    while width * 2 <= STARTS:
        low = np.minimum(low[:-width], low[width:])
        width *= 2
    low = np.minimum(low[: len(low) - (STARTS - width)], low[STARTS - width :])
    place = (low & np.uint64((1 << 24) - 1)).astype(np.int64)
    first = np.flatnonzero(np.concatenate([[True], place[1:] != place[:-1]]))
    last = np.concatenate([first[1:] - 1, [len(place) - 1]])
    return hashes[place[first]].view(np.int64), place[first], first, last


def suffix_order(text: np.ndarray, longest: int) -> np.ndarray:
    """Order of all suffixes of ``text``: strings of at most ``longest`` bytes, each ended by a 0.

    Only suffixes smaller than their successors are compared directly.  Every
    other is larger than its successor, so scanning the buckets of first bytes
    upwards finds its successor already placed and its own place from it.
    """
    n = len(text)
    # Smaller than its successor: decided by the next byte that differs.
    change = np.flatnonzero(np.concatenate([text[1:] != text[:-1], [True]]))
    ahead = change[np.searchsorted(change, np.arange(n))]
    smaller = (np.append(text, 0)[ahead + 1] > text) & (text != 0)
    padded = np.concatenate([text, np.zeros(longest, np.uint8)])
    direct = np.flatnonzero(smaller)
    # A suffix ends with its string, since comparing beyond the 0 would only part equal strings.
    rows = np.lib.stride_tricks.sliding_window_view(padded, longest)[direct]
    keys = np.ascontiguousarray(rows)
    ends = np.flatnonzero(text == 0)
    length = ends[np.searchsorted(ends, direct)] - direct
    keys[np.arange(longest) >= length[:, None]] = 0
    direct = direct[np.argsort(keys.view(f"S{longest}")[:, 0], kind="stable")]
    run = ahead - np.arange(n)
    by_byte = np.argsort(text, kind="stable")
    bounds = np.searchsorted(text[by_byte], np.arange(257))
    direct_bounds = np.searchsorted(text[direct], np.arange(257))
    rank, order, placed = np.zeros(n + 1, np.int64), np.empty(n, np.int64), 0
    for byte in range(256):
        bucket = by_byte[bounds[byte] : bounds[byte + 1]]
        if not len(bucket):
            continue
        larger = bucket[~smaller[bucket]]
        if byte == 0:
            order[: len(larger)] = larger
            placed = len(larger)
            continue
        # In a run of one byte, the suffix nearer to its end comes first and places the one before it.
        larger = larger[np.argsort(run[larger], kind="stable")]
        steps = np.searchsorted(run[larger], np.arange(run[larger].max(initial=-1) + 2))
        for a, b in zip(steps[:-1], steps[1:], strict=True):
            wave = larger[a:b]
            wave = wave[np.argsort(rank[wave + 1], kind="stable")]
            order[placed : placed + len(wave)] = wave
            rank[wave] = np.arange(placed, placed + len(wave))
            placed += len(wave)
        own = direct[direct_bounds[byte] : direct_bounds[byte + 1]]
        order[placed : placed + len(own)] = own
        rank[own] = np.arange(placed, placed + len(own))
        placed += len(own)
    return order


def repeated_starts(strings: list[bytes], place: np.ndarray) -> np.ndarray:
    """Which starts of the joined strings (one byte between them) begin ``LENGTH`` bytes that start earlier elsewhere.

    ``place`` orders the strings by document and start; of equal strings of
    bytes the first in that order is the original.
    """
    # UTF-8 has no byte 255, so one can be added to make room for the 0 at each end.
    text = np.frombuffer(b"\xff".join(strings) + b"\xff", np.uint8) + np.uint8(1)
    sizes = np.array([len(s) for s in strings])
    order = suffix_order(text, int(sizes.max()) + 1)
    begin = np.concatenate([[0], np.cumsum(sizes + 1)[:-1]])
    owner = np.repeat(np.arange(len(strings)), sizes + 1)
    offset = np.arange(len(text)) - begin[owner]
    order = order[offset[order] + LENGTH <= sizes[owner[order]]]
    repeated = np.zeros(len(text), bool)
    if len(order) < 2:
        return repeated
    windows = np.lib.stride_tricks.sliding_window_view(text, LENGTH)
    same = np.concatenate([(windows[order[a : a + 65536]] == windows[order[a + 1 : a + 65537]][: len(order[a : a + 65536])]).all(axis=1) if a + 65537 <= len(order) else (windows[order[a:-1]] == windows[order[a + 1 :]]).all(axis=1) for a in range(0, len(order) - 1, 65536)])
    group = np.concatenate([[0], np.cumsum(~same)])
    by_place = np.lexsort((offset[order], place[owner[order]], group))
    later = np.concatenate([[False], group[by_place][1:] == group[by_place][:-1]])
    repeated[order[by_place[later]]] = True
    return repeated


def drop_repeated_passages(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Per row: id, ``n_bytes``, ``spans`` (start and end of each removed run of bytes) and ``kept`` (the other bytes).

    A byte of the UTF-8 text goes when it lies in a string of 100 bytes that
    also starts earlier: in a document with a smaller id, or before it in the
    same one.  Strings never reach over the end of a document, overlaps count,
    and all are judged on the texts as given.  A null text is empty.  Rows
    equal in id and text are treated alike; rows without an id stay whole and
    make no other row a repeat.

    1. Of equal texts only the first is searched; the others go whole.
    2. Every string of 100 bytes is anchored at one of its parts, and only the
       anchors (one for some 35 bytes) are shuffled to see which occur twice.
    3. The bytes around those meet by anchor.  There a two-stage suffix sort
       puts equal strings side by side, and the first in the corpus stays.
    """
    kind = docs.schema[id_col].dataType.simpleString()
    own = docs.select(F.col(id_col).alias("id"), whole_text(text_col).alias("text"))
    prints = stored(own.select("id", F.xxhash64("text").alias("own"), F.octet_length("text").alias("size")), "text-prints")
    first = prints.groupBy("own", "size").agg(F.min("id").alias("first")).where("first IS NOT NULL")

    def to_anchors(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            done: set[int] = set()
            for text, own in zip(batch["text"], batch["own"], strict=True):
                raw = np.frombuffer(text.encode(), np.uint8)
                if own in done or len(raw) < LENGTH:
                    continue
                done.add(own)
                for start in range(0, len(raw) - LENGTH + 1, PIECE):
                    key, place, a, b = anchors(raw[start : start + PIECE + LENGTH - 1])
                    yield pd.DataFrame({"key": key, "own": own, "at": (start + a) << 7 | (b - a)})

    def in_bulk(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held, size = [], 0
        for frame in to_anchors(batches):
            held.append(frame)
            size += len(frame)
            if size >= 100_000:
                yield pd.concat(held)
                held, size = [], 0
        if held:
            yield pd.concat(held)

    def held_twice(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        rows = pd.concat([*batches, pd.DataFrame()])
        if len(rows):
            order = np.lexsort((rows["at"], rows["own"], rows["key"]))
            key, own, at = (rows[c].to_numpy()[order] for c in ("key", "own", "at"))
            new = np.concatenate([[True], (key[1:] != key[:-1]) | (own[1:] != own[:-1]) | (at[1:] != at[:-1])])
            key, own, at = key[new], own[new], at[new]
            same = key[1:] == key[:-1]
            more = np.concatenate([[False], same]) | np.concatenate([same, [False]])
            yield pd.DataFrame({"key": key[more], "own": own[more], "at": at[more]})

    found = own.where("id IS NOT NULL").select("text", F.xxhash64("text").alias("own")).mapInPandas(in_bulk, "key long, own long, at long")
    repeated = stored(found.repartition("key").mapInPandas(held_twice, "key long, own long, at long"), "repeated-anchors")
    # The texts are shuffled once: both joins below are on the id alone and read the same exchange.
    texts = own.where("id IS NOT NULL").repartition("id")
    wanted = repeated.join(first, "own").groupBy(F.col("first").alias("id"), "own").agg(F.collect_list(F.struct("key", "at")).alias("near"))

    def to_strings(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for at in range(0, len(batch), 200):
                rows = [(near["key"], id_, near["at"] >> 7, raw[near["at"] >> 7 : (near["at"] >> 7) + (near["at"] & 127) + LENGTH]) for id_, text, list_ in batch.iloc[at : at + 200].itertuples(index=False) for raw in [text.encode()] for near in list_]
                yield pd.DataFrame(rows, columns=["key", "id", "start", "string"]).astype({"id": batch["id"].dtype})

    strings = texts.join(wanted, "id").where(F.xxhash64("text") == F.col("own")).select("id", "text", "near").mapInPandas(to_strings, f"key long, id {kind}, start long, string binary")

    def to_runs(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        rows = pd.concat([*batches, pd.DataFrame()])
        if not len(rows):
            return
        rows = rows.sort_values(["key", "id", "start"], ignore_index=True)
        # What equals an earlier string as a whole needs no sorting, so a passage with many copies is sorted once.
        copy = rows.duplicated(["key", "string"])
        again = rows[copy]
        yield pd.DataFrame({"id": again["id"], "start": again["start"], "end": again["start"] + again["string"].map(len).astype("int64")})
        rows = rows[~copy].reset_index(drop=True)
        size = rows["string"].map(len).to_numpy()
        # Whole groups of one anchor, a bounded number of bytes at a time.
        group = np.flatnonzero(np.concatenate([[True], rows["key"].to_numpy()[1:] != rows["key"].to_numpy()[:-1], [True]]))
        bytes_before = np.concatenate([[0], np.cumsum(size)])
        a = 0
        while a < len(group) - 1:
            b = max(a + 1, int(np.searchsorted(bytes_before[group], bytes_before[group[a]] + SORTED)) - 1)
            part = rows.iloc[group[a] : group[b]]
            place = part.sort_values(["id", "start"]).index.argsort()
            marks = repeated_starts(part["string"].tolist(), place)
            edge = np.flatnonzero(np.diff(np.concatenate([[False], marks, [False]]).astype(np.int8)))
            begin = np.concatenate([[0], np.cumsum(part["string"].map(len).to_numpy() + 1)])
            owner = np.searchsorted(begin, edge[::2], "right") - 1
            from_ = part["start"].to_numpy()[owner] + edge[::2] - begin[owner]
            yield pd.DataFrame({"id": part["id"].to_numpy()[owner], "start": from_, "end": from_ + edge[1::2] - edge[::2] - 1 + LENGTH})
            a = b

    runs = strings.repartition("key").mapInPandas(to_runs, f"id {kind}, start long, end long").groupBy("id").agg(F.collect_list(F.struct("start", "end")).alias("runs"))

    @F.pandas_udf("spans array<struct<start: long, end: long>>, kept binary")
    def cut(texts: pd.Series, runs: pd.Series, copy: pd.Series) -> pd.DataFrame:
        spans, kept = [], []
        for text, own, whole in zip(texts, runs, copy, strict=True):
            raw, merged = text.encode(), []
            for start, end in [(0, len(raw))] if whole and len(raw) >= LENGTH else sorted((r["start"], r["end"]) for r in own) if own is not None else []:
                if merged and start <= merged[-1][1]:
                    merged[-1][1] = max(end, merged[-1][1])
                else:
                    merged.append([start, end])
            edges = [0, *(x for span in merged for x in span), len(raw)]
            spans.append([{"start": a, "end": b} for a, b in merged])
            kept.append(b"".join(raw[a:b] for a, b in zip(edges[::2], edges[1::2], strict=True)))
        return pd.DataFrame({"spans": spans, "kept": kept})

    copies = prints.where("id IS NOT NULL").join(first, ["own", "size"]).where("id <> first").groupBy("id").agg(F.collect_set("own").alias("copies"))
    marked = texts.join(runs.join(copies, "id", "full"), "id", "left")
    copy = F.coalesce(F.array_contains("copies", F.xxhash64("text")), F.lit(False))
    size = F.octet_length("text").cast("long").alias("n_bytes")
    result = marked.select("id", size, cut("text", "runs", copy).alias("cut"))
    whole = F.struct(F.array().cast("array<struct<start: long, end: long>>").alias("spans"), F.encode("text", "UTF-8").alias("kept"))
    result = result.union(own.where("id IS NULL").select("id", size, whole))
    return result.select(F.col("id").alias(id_col), "n_bytes", "cut.spans", "cut.kept")


def repeated_passages_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Removed bytes and runs per document over all ``documents``, with the digest of the bytes that stay."""
    found = drop_repeated_passages(read_table(spark, tables_dir, "documents"))
    removed = F.col("n_bytes") - F.octet_length("kept")
    return found.select("doc_id", "n_bytes", removed.cast("long").alias("n_removed"), F.size("spans").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"))
