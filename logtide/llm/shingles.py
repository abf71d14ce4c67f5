"""Documents with nearly the same words: a join on the overlap of their word shingles."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import chain
from uuid import uuid4

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from logtide.llm.common import whole_text
from logtide.llm.components import connected_components, local_components
from logtide.operators.tables import bucketed_table, stored
from logtide.session import read_table

WORDS = 5
#: Documents are near when 100 * overlap >= PERCENT * union.
PERCENT = 75
#: Near sets must share one of their rarest shingles, and one more for each so many that the smaller has.
PER_SHARED = 48
#: Counters that tell common shingles from rare ones, and the parts in which they are summed.
COUNTERS, PARTS = 1 << 20, 64
#: Bytes of text that are hashed at once, shingle columns multiplied at once, documents of a group compared at once.
PIECE, COLUMNS, BLOCK = 1 << 19, 4096, 256
#: Members of each group that others are compared with before blocks are, and how many of them each other is sent to.
HUBS, NEAREST = 8, 2
#: Bits that tell which texts have to be sent as sets.
MARKS = 1 << 26
FACTOR = 0x9E3779B97F4A7C15
SPACE = np.isin(np.arange(256), [32, 9, 10, 11, 12, 13])
BYTE_CODES = np.random.default_rng(1).integers(1, 1 << 63, 256, np.uint64)


def mix(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(31))) * np.uint64(FACTOR)
    return x ^ (x >> np.uint64(29))


def least_shared(n):
    """How many of their rarest shingles two near sets must share, the smaller set having ``n``."""
    return 1 + n // PER_SHARED


def may_be_smaller(n, at):
    """Whether the shingle of rank ``at`` in a set of ``n`` can be among the rarest that it shares with a near set no smaller than itself.

    Such sets share at least 3/7 of the sum of their sizes, so 6/7 of ``n``.
    """
    return 7 * (n - at + least_shared(n) - 1) >= 6 * n


def word_hashes(text: bytes) -> np.ndarray:
    """A 64-bit hash of each word of ``text``, cut at ASCII white space and hashed a piece at a time."""
    found, start = [], 0
    while start < len(text):
        end = start + PIECE
        while end < len(text) and not SPACE[text[end]]:
            end += 1
        raw = np.frombuffer(text[start:end], np.uint8)
        power = np.full(len(raw) + 1, FACTOR, np.uint64)
        power[0] = 1
        inverse = np.full(len(raw) + 1, pow(FACTOR, -1, 1 << 64), np.uint64)
        inverse[0] = 1
        sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(BYTE_CODES[raw] * np.cumprod(power)[:-1], dtype=np.uint64)])
        edge = np.flatnonzero(np.diff(np.concatenate([[True], SPACE[raw], [True]])))
        first, last = edge[::2], edge[1::2]
        found.append(mix((sums[last] - sums[first]) * np.cumprod(inverse)[first]))
        start = end
    return np.concatenate(found) if found else np.zeros(0, np.uint64)


def shingle_sets(texts: list[str]) -> Iterator[np.ndarray]:
    """Per text its distinct shingle hashes in order; fewer than five words are one shingle, none are none."""
    at = 0
    while at < len(texts):
        part, size = [], 0
        while at < len(texts) and (not part or size < PIECE // 2):
            part.append(texts[at].encode().lower())
            size += len(part[-1])
            at += 1
        counts = np.array([len(t.split()) if len(t) < PIECE else -1 for t in part])
        words = word_hashes(b" ".join(part))
        counts[counts < 0] = len(words) - counts[counts >= 0].sum()
        ends = np.cumsum(counts)
        total = np.zeros(max(0, len(words) - WORDS + 1), np.uint64)
        for k in range(WORDS):
            total += words[k : k + len(total)] * np.uint64(pow(FACTOR, k + 2, 1 << 64))
        total = mix(total)
        for n, end in zip(counts, ends, strict=True):
            if n >= WORDS:
                yield np.unique(total[end - n : end - WORDS + 1])
            else:
                few = words[end - n : end]
                yield mix(np.array([sum(int(w) * pow(FACTOR, k + 9, 1 << 64) for k, w in enumerate(few)) % (1 << 64)], np.uint64))[: min(n, 1)]


def fingerprint(shingles: np.ndarray) -> int:
    """One number for a whole set."""
    return int(mix(mix(shingles + np.uint64(1)).sum(dtype=np.uint64, keepdims=True) + np.uint64(len(shingles))).view(np.int64)[0])


def packed_set(shingles: np.ndarray) -> bytes:
    """The upper 56 bits of each hash of an ordered set, as steps from one to the next, bytes of equal weight side by side."""
    steps = np.diff(shingles >> np.uint64(8), prepend=np.uint64(0))
    return steps.astype("<u8").view(np.uint8).reshape(-1, 8)[:, :7].T.tobytes()


def unpacked_set(data: bytes) -> np.ndarray:
    """The hashes that ``packed_set`` kept."""
    steps = np.zeros((len(data) // 7, 8), np.uint8)
    steps[:, :7] = np.frombuffer(data, np.uint8).reshape(7, -1).T
    return np.cumsum(steps.view("<u8")[:, 0], dtype=np.uint64)


def overlaps(sets: list[np.ndarray]) -> np.ndarray:
    """How many shingles each two of the sets share: the incidence matrix times its transpose, by blocks of columns."""
    row = np.repeat(np.arange(len(sets)), [len(s) for s in sets])
    _, column, count = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    shared = count[column] > 1
    row, column = row[shared], column[shared]
    _, column = np.unique(column, return_inverse=True)
    order = np.argsort(column, kind="stable")
    row, column = row[order], column[order]
    total = np.diag([float(len(s)) for s in sets])
    product = np.zeros_like(total)
    for start in range(0, int(column[-1]) + 1 if len(column) else 0, COLUMNS):
        a, b = np.searchsorted(column, [start, start + COLUMNS])
        block = np.zeros((len(sets), COLUMNS), np.float32)
        block[row[a:b], column[a:b] - start] = 1
        product += block @ block.T
    np.fill_diagonal(product, np.diag(total))
    return product


def near_duplicate_texts(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Per row: id, ``n_shingles`` and ``component_id``.

    A text's set holds its distinct runs of five words (A-Z in lower case,
    ASCII white space between words); fewer words are one run, and a null or
    wordless text has none and links with nothing.  Two texts link when they
    share at least 75 % of the shingles that either has; ``component_id`` is
    the smallest id reachable over links.

    1. Equal sets are one set from here on, so copies cost nothing.
    2. Two near sets must share some of the rarest third of their shingles;
       only that third is shuffled.  Which are rare is read from counters
       over all texts, of fixed size; they set the order only, so a wrong
       guess costs time and loses nothing.
    3. Of the sets that share such a shingle, a few are hubs.  Each set is
       compared with the hubs that it shares most with, which joins most of a
       group of near copies.
    4. Sets still in different components are compared in blocks.  Two blocks
       meet when they share enough rare shingles and have sets of fitting
       sizes.  The overlaps of all their sets are then the product of their
       incidence matrices, summed over blocks of shingles.  Only links that join
       components leave a pair of blocks, never all pairs in it.
    """
    own = docs.select(F.col(id_col).alias("id"), whole_text(text_col).alias("text"))

    def summaries(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        seen = np.zeros(COUNTERS, np.int64)
        for batch in batches:
            sizes, prints = [], []
            for shingles in shingle_sets(batch["text"].tolist()):
                sizes.append(len(shingles))
                prints.append(fingerprint(shingles) if len(shingles) else 0)
                np.add.at(seen, (shingles >> np.uint64(44)).astype(np.int64), 1)
            yield pd.DataFrame({"id": batch["id"], "n": sizes, "own": prints, "part": -1, "seen": None})
        yield pd.DataFrame({"id": None, "n": 0, "own": 0, "part": range(PARTS), "seen": [x.astype(np.int32).tolist() for x in np.split(seen, PARTS)]})

    kind = docs.schema[id_col].dataType.simpleString()
    first = stored(own.mapInPandas(summaries, f"id {kind}, n long, own long, part int, seen array<int>"), "shingle-summaries")
    texts = first.where("part < 0")

    def summed(group: pd.DataFrame) -> pd.DataFrame:
        return pd.DataFrame({"part": [group["part"].iloc[0]], "level": [np.log2(1 + np.sum(group["seen"].tolist(), axis=0, dtype=np.int64)).astype(np.uint8).tobytes()]})

    levels = first.where("part >= 0").select("part", "seen").groupBy("part").applyInPandas(summed, "part int, level binary").collect()
    level = np.frombuffer(b"".join(bytes(r["level"]) for r in sorted(levels, key=lambda r: r["part"])) or bytes(COUNTERS), np.uint8).astype(np.uint64)

    def rarest(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            done: set[int] = set()
            keys, sizes, prints = [], [], []
            for shingles in shingle_sets(batch["text"].tolist()):
                n = len(shingles)
                if not n or (own := fingerprint(shingles)) in done:
                    continue
                done.add(own)
                # The order: how common, then the hash itself.
                order = (level[shingles >> np.uint64(44)] << np.uint64(58)) | (shingles >> np.uint64(6))
                most = n - -(-PERCENT * n // 100) + least_shared(n)
                keys.append(np.sort(np.partition(order, most - 1)[:most]))
                sizes.append(n)
                prints.append(own)
            if keys:
                counts = [len(k) for k in keys]
                ranks = np.concatenate([np.arange(c, dtype=np.int32) for c in counts])
                yield pd.DataFrame({"key": np.concatenate(keys).view(np.int64), "own": np.repeat(prints, counts), "n": np.repeat(np.array(sizes, np.int32), counts), "at": ranks})

    def held_twice(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        rows = pd.concat([*batches, pd.DataFrame({"key": [], "own": [], "n": [], "at": []}, dtype=np.int64)])
        order = np.lexsort((rows["own"], rows["key"]))
        key, own, n, at = (rows[c].to_numpy()[order] for c in ("key", "own", "n", "at"))
        new = np.concatenate([[True], (key[1:] != key[:-1]) | (own[1:] != own[:-1])])[: len(key)]
        key, own, n, at = key[new], own[new], n[new], at[new]
        if len(key):
            start = np.flatnonzero(np.concatenate([[True], key[1:] != key[:-1]]))
            size = np.diff(np.append(start, len(key)))
            more = np.repeat((size > 1) & np.logical_or.reduceat(may_be_smaller(n, at), start), size)
            yield pd.DataFrame({"key": key[more], "own": own[more], "n": n[more], "at": at[more]})

    shared = stored(own.mapInPandas(rarest, "key long, own long, n int, at int").repartition("key").mapInPandas(held_twice, "key long, own long, n int, at int"), "shared-shingles")
    # Near sets share several of these shingles, so a set that holds too few of them has no near one.
    lists = shared.groupBy("key").agg(F.count(F.lit(1)).alias("size"))
    most = shared.join(lists, "key").groupBy("own", "n").agg(F.max(F.struct("size", "key")).alias("most"), F.count(F.lit(1)).alias("held"))
    most = stored(most.where(F.col("held") >= 1 + F.floor(F.col("n") * PERCENT / 100 / PER_SHARED)).select("own", "most.size", "most.key"), "shingle-groups")
    shared = stored(shared.join(most.select("own"), "own", "left_semi"), "shared-shingles")
    # One text of each such set gives it.  Bits, of fixed size, tell which, so that no text is shuffled and few other sets are.
    wanted = texts.groupBy("own").agg(F.min("id").alias("id")).join(most.select("own"), "own")
    wanted = stored(wanted.select("own", F.xxhash64("id").alias("giver")), "wanted-sets")

    def marked(group: pd.DataFrame) -> pd.DataFrame:
        bits = np.zeros(MARKS // PARTS, bool)
        bits[group["mark"].to_numpy() // PARTS] = True
        return pd.DataFrame({"part": [group["mark"].iloc[0] % PARTS], "bits": [np.packbits(bits).tobytes()]})

    places = wanted.select(F.pmod("giver", F.lit(MARKS)).alias("mark")).groupBy(F.pmod("mark", F.lit(PARTS)))
    marks = np.zeros((PARTS, MARKS // PARTS // 8), np.uint8)
    for row in places.applyInPandas(marked, "part int, bits binary").collect():
        marks[row["part"]] = np.frombuffer(row["bits"], np.uint8)
    marks = docs.sparkSession.sparkContext.broadcast(marks)

    def to_sets(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            mark = batch["giver"].to_numpy() % MARKS
            at = mark // PARTS
            batch = batch[(marks.value[mark % PARTS, at // 8] >> (7 - at % 8)) & 1 == 1]
            for start in range(0, len(batch), 1000):
                part = batch.iloc[start : start + 1000]
                found = list(shingle_sets(part["text"].tolist()))
                yield pd.DataFrame({"own": [fingerprint(s) if len(s) else 0 for s in found], "from": part["giver"].to_numpy(), "shingles": [packed_set(s) for s in found]})

    # Stored by set, so that joins with it move the few sets asked for and not all.
    spark, name = docs.sparkSession, f"shingle_sets_{uuid4().hex}"
    many = int(spark.conf.get("spark.sql.shuffle.partitions"))
    sets = own.select(F.xxhash64("id").alias("giver"), "text").mapInPandas(to_sets, "own long, from long, shingles binary")
    sets = sets.repartition(many, "own").join(wanted, "own").where(F.col("from") == F.col("giver")).select("own", "shingles")
    sets = bucketed_table(sets, name, None, "own", many)

    def compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        """Links that join the components of the sets of each pair of blocks."""
        waiting = pd.DataFrame()
        for batch in chain(batches, [None]):
            rows = waiting if batch is None else pd.concat([waiting, batch])
            if rows.empty:
                continue
            # Rows come sorted by pair; the last pair may go on in the next batch.
            whole = rows if batch is None else rows[rows["pair"] != rows["pair"].iloc[-1]]
            waiting = rows.iloc[len(whole) :]
            a_side, b_side = [], []
            for _, group in whole.groupby("pair", sort=False):
                product = overlaps([unpacked_set(s) for s in group["shingles"]])
                size = np.diag(product)
                near = 100 * product >= PERCENT * (size[:, None] + size - product)
                a, b = np.nonzero(np.triu(near, 1))
                root = local_components(a, b, len(group))
                names = group["own"].to_numpy()
                joined = root != np.arange(len(group))
                a_side.append(names[joined])
                b_side.append(names[root[joined]])
            if a_side:
                yield pd.DataFrame({"a": np.concatenate(a_side), "b": np.concatenate(b_side)})

    def links(members: DataFrame) -> DataFrame:
        """Links among the sets ``own`` of each ``pair``."""
        sent = members.distinct().join(sets, "own").select("pair", "own", "shingles")
        return stored(sent.repartition("pair").sortWithinPartitions("pair").mapInPandas(compare, "a long, b long"), "shingle-links")

    def apart(label: DataFrame | None) -> DataFrame:
        """The shingles that sets of different components share."""
        marked = shared.withColumn("component", F.col("own")) if label is None else shared.join(label, "own", "left").withColumn("component", F.coalesce("component", "own"))
        open_ = marked.groupBy("key").agg(F.min("component").alias("low"), F.max("component").alias("high")).where("low <> high").select("key")
        return stored(marked.join(open_, "key"), "shingles-apart")

    # The same few sets are chosen under every shingle that they hold; each other is sent to those it shares most with.
    rows = apart(None)
    chosen = [F.min(F.struct(F.xxhash64(F.lit(k), "own").alias("h"), F.struct(F.col("own").alias("hub"), F.col("n").alias("m"), F.col("at").alias("hub_at")).alias("hub"))).alias(f"hub{k}") for k in range(HUBS)]
    hubs = rows.groupBy("key").agg(*chosen).select("key", F.inline(F.array_distinct(F.array(*[f"hub{k}.hub" for k in range(HUBS)]))))
    # What two sets can still share from this shingle on, with those that they may share before it, must make them near.
    fits = 7 * (F.least(F.col("n") - F.col("at"), F.col("m") - F.col("hub_at")) + F.floor(F.least("n", "m") / PER_SHARED)) >= 3 * (F.col("n") + F.col("m"))
    pairs = rows.join(hubs, "key").where((F.col("own") != F.col("hub")) & fits).groupBy("own", "hub").agg(F.count(F.lit(1)).alias("held"), F.min(F.least("n", "m")).alias("least"))
    pairs = pairs.where(F.col("held") >= 1 + F.floor(F.col("least") / PER_SHARED))
    nearest = F.row_number().over(Window.partitionBy("own").orderBy(F.desc("held"), F.xxhash64("hub"), "hub"))
    pairs = stored(pairs.withColumn("nearest", nearest).where(F.col("nearest") <= NEAREST).select("hub", "own"), "shingle-pairs")
    dealt = F.pmod(F.xxhash64("own"), F.ceil(F.col("near") / BLOCK))
    pairs = pairs.join(pairs.groupBy("hub").agg(F.count(F.lit(1)).alias("near")), "hub").select("hub", "own", F.xxhash64("hub", dealt).alias("pair"))
    found = links(pairs.select("pair", "own").union(pairs.select("pair", "hub")))
    label = stored(connected_components(found).withColumnRenamed("id", "own"), "shingle-components")

    # Large components get blocks of their own, so that those blocks need not meet each other.
    rows = apart(label)
    large = label.groupBy("component").agg(F.count(F.lit(1)).alias("members")).where(F.col("members") >= BLOCK).select("component", F.lit(True).alias("large"))
    chunk = F.pmod(F.xxhash64("own"), F.ceil(F.col("size") / BLOCK))
    placed = rows.select("own", "n", "component").distinct().join(large, "component", "left").join(most.withColumnRenamed("key", "group"), "own")
    placed = stored(placed.select("own", "n", "component", F.xxhash64("group", F.when(F.col("large"), F.col("component")), chunk).alias("block")), "shingle-blocks")
    blocks = placed.groupBy("block").agg(F.min("component").alias("low"), F.max("component").alias("high"), F.min("n").alias("least"), F.max("n").alias("most"))
    held = stored(rows.select("key", "own").join(placed.select("own", "block"), "own").select("key", "block").distinct(), "block-shingles")
    meeting = held.join(held.withColumnRenamed("block", "other"), "key").where("block <= other").groupBy("block", "other").agg(F.count(F.lit(1)).alias("held"))
    meeting = meeting.join(blocks, "block").join(blocks.toDF("other", "other_low", "other_high", "other_least", "other_most"), "other")
    apart_ = (F.col("low") != F.col("high")) | (F.col("other_low") != F.col("other_high")) | (F.col("low") != F.col("other_low"))
    sizes = (100 * F.col("most") >= PERCENT * F.col("other_least")) & (100 * F.col("other_most") >= PERCENT * F.col("least"))
    enough = F.col("held") >= 1 + F.floor(F.greatest("least", "other_least") * PERCENT / 100 / PER_SHARED)
    meeting = stored(meeting.where(apart_ & sizes & enough).select(F.xxhash64("block", "other").alias("pair"), F.explode(F.array_distinct(F.array("block", "other"))).alias("block")), "meeting-blocks")
    found = found.union(links(meeting.join(placed.select("own", "block"), "block").select("pair", "own")))
    label = connected_components(found).withColumnRenamed("id", "own")
    spark.sql(f"DROP TABLE {name}")
    # From sets back to ids: the smallest id of each component.
    joined = texts.where("n > 0").join(label, "own", "left").withColumn("component", F.coalesce("component", "own"))
    smallest = joined.groupBy("component").agg(F.min("id").alias("component_id"))
    alone = texts.where("n = 0").select("id", "n", F.col("id").alias("component_id"))
    return joined.join(smallest, "component").select("id", "n", "component_id").union(alone).select(F.col("id").alias(id_col), F.col("n").alias("n_shingles"), "component_id")


def keep_one_of_near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` without the rows whose component has a smaller id."""
    found = near_duplicate_texts(docs, id_col, text_col)
    dropped = found.where(F.col(id_col) != F.col("component_id")).select(id_col)
    return docs.join(dropped, id_col, "left_anti")


def near_duplicates_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Components of near-duplicate texts over all ``documents``."""
    return near_duplicate_texts(read_table(spark, tables_dir, "documents"))
