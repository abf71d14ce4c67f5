"""Packing documents into training sequences with as little padding as possible."""

from __future__ import annotations

import os
import zlib
from bisect import bisect_left, bisect_right, insort
from collections import Counter, defaultdict
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logtide.llm.common import whole_text
from logtide.llm.token_ids import word_ids
from logtide.operators.tables import stored
from logtide.session import read_table

#: Lengths are planned in so many classes, each rounded up.
CLASSES = 64
#: Step of the multiplicative weights; smaller is nearer to the best fractional plan.
STEP = 0.35
#: Which shares of the sequences are opened again to be filled better.
SHARES = (1 / 16, 1 / 8, 1 / 4, 1 / 2, 3 / 4, 7 / 8)
#: Texts that are tokenized at once.
TEXTS = 512


def token_pieces(docs: DataFrame, id_col: str, text_col: str, definition: str, capacity: int, end_id: int) -> DataFrame:
    """The token pieces of each document: ``piece``, ``start``, ``length`` and the crc32 of its ids."""

    def pieces(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encoder, end = word_ids(definition), np.array([end_id], "<u4").tobytes()
        for batch in batches:
            for at in range(0, len(batch), TEXTS):
                part = batch.iloc[at : at + TEXTS]
                rows = [
                    (own, n, n * capacity, len(cut) // 4, zlib.crc32(cut))
                    for own, ids in zip(part["_id"], encoder.encode(part["_text"].tolist()), strict=True)
                    for n, cut in enumerate((ids + end)[i : i + 4 * capacity] for i in range(0, len(ids) + 4, 4 * capacity))
                ]
                yield pd.DataFrame(rows, columns=["_id", "piece", "start", "length", "ids_crc32"]).astype({"_id": part["_id"].dtype})

    kind = docs.schema[id_col].dataType.simpleString()
    own = docs.select(F.col(id_col).alias("_id"), whole_text(text_col).alias("_text"))
    return own.mapInPandas(pieces, f"_id {kind}, piece int, start long, length long, ids_crc32 long")


def best_pattern(worth: np.ndarray) -> np.ndarray:
    """How many items of each class fill one sequence with the greatest worth (unbounded knapsack).

    ``worth[k]`` is the worth of an item that takes ``k + 1`` of the units.
    """
    units = len(worth)
    best, last = np.zeros(units + 1), np.zeros(units + 1, int)
    for room in range(1, units + 1):
        gain = best[room - 1 :: -1][:room] + worth[:room]
        last[room] = np.argmax(gain)
        best[room] = gain[last[room]]
    pattern, room = np.zeros(units, int), units
    while room > 0:
        pattern[last[room]] += 1
        room -= last[room] + 1
    return pattern


def fractional_plan(demand: np.ndarray, step: float = STEP) -> dict[tuple[int, ...], float]:
    """Patterns and how often each is used, covering ``demand`` with nearly the fewest sequences.

    Multiplicative weights for the configuration linear program: the class
    covered least weighs most, the knapsack finds the pattern that helps most,
    and its use is raised in small steps.  The result is scaled so that every
    class is just covered.
    """
    wanted = np.flatnonzero(demand)
    if not len(wanted):
        return {}
    need, covered, uses = demand[wanted].astype(float), np.zeros(len(wanted)), Counter()
    enough = np.log(len(wanted) + 1) / step
    while covered.min() < enough:
        worth = np.zeros(len(demand))
        worth[wanted] = np.exp(covered.min() - covered) / need
        pattern = best_pattern(worth)
        pattern[demand == 0] = 0
        held = pattern[wanted]
        amount = step * (need[held > 0] / held[held > 0]).min()
        covered += amount * held / need
        uses[tuple(pattern)] += amount
    return {pattern: amount / covered.min() for pattern, amount in uses.items()}


def best_fit(items: dict[int, int], capacity: int) -> list[tuple[int, dict[int, int]]]:
    """Groups of equal sequences (how many, copies of each length) that hold ``items``, each put, longest first, where it leaves the least room."""
    groups: dict[int, list[tuple[int, dict[int, int]]]] = defaultdict(list)
    rooms: list[int] = []
    for length in sorted(items, reverse=True):
        n = items[length]
        while n:
            at = bisect_left(rooms, length)
            room = rooms[at] if at < len(rooms) else capacity
            if at < len(rooms):
                count, slots = groups[room].pop()
                if not groups[room]:
                    del rooms[at]
            else:
                count, slots = -(-n // (capacity // length)), {}
            fit = min(room // length, n)
            used = min(count, n // fit)
            put = [(room - fit * length, (used, {**slots, length: slots.get(length, 0) + fit}))]
            if used < count and slots:
                put.append((room, (count - used, slots)))
            for left, group in put:
                if not groups[left]:
                    insort(rooms, left)
                groups[left].append(group)
            n -= used * fit
    return [group for same in groups.values() for group in same]


def plan_sequences(histogram: dict[int, int], capacity: int) -> list[tuple[int, list[tuple[int, int]]]]:
    """Turn a histogram of lengths into groups of equal sequences: (how many, [(length, copies), ...]).

    The fractional plan is rounded down to whole sequences.  Their items take
    the longest lengths left in their class, but for the last, which gives way
    to the longest items that fill the room.  What remains at the end goes,
    longest first, where it leaves the least room.  Then the sequences with the
    most room are opened again and filled anew in that way, first few and then
    more of them, for as long as that saves any.  All steps work on counts, so
    the cost depends on the number of distinct lengths and not on that of
    documents.
    """
    unit = -(-capacity // CLASSES)
    left = {length: n for length, n in histogram.items() if n}
    stock = sorted(left)
    demand = np.zeros(-(-capacity // unit))
    for length, n in left.items():
        demand[-(-length // unit) - 1] += n
    rooms: dict[int, list[list]] = defaultdict(list)

    def longest(most: int, slots: Counter) -> int:
        """The longest length up to ``most`` of which ``slots`` doesn't hold all that are left; 0 if there is none."""
        at = bisect_right(stock, most) - 1
        while at >= 0 and slots[stock[at]] >= left[stock[at]]:
            at -= 1
        return stock[at] if at >= 0 else 0

    for pattern, amount in sorted(fractional_plan(demand).items(), key=lambda x: -x[1]):
        times, classes = int(amount), [k for k, copies in enumerate(pattern) for _ in range(copies)][::-1]
        while times > 0 and stock:
            slots, room = Counter(), capacity
            for k in classes[:-1]:
                length = longest(min(room, (k + 1) * unit), slots)
                if length > k * unit:
                    slots[length] += 1
                    room -= length
            while length := longest(room, slots):
                copies = min(room // length, left[length] - slots[length])
                slots[length] += copies
                room -= length * copies
            same = min([times, *(left[length] // n for length, n in slots.items())])
            for length, n in slots.items():
                left[length] -= same * n
            stock = [length for length in stock if left[length]] if any(not left[x] for x in slots) else stock
            times -= same
            rooms[room].append([same, dict(slots)])
    groups = [(count, slots) for opened in rooms.values() for count, slots in opened] + best_fit(left, capacity)
    fewest = -(-sum(length * n for length, n in histogram.items()) // capacity)
    for share in SHARES:
        while (total := sum(count for count, _ in groups)) > fewest:
            groups.sort(key=lambda g: sum(length * n for length, n in g[1].items()))
            opened, at = 0, 0
            while opened < share * total:
                opened, at = opened + groups[at][0], at + 1
            items = Counter()
            for count, slots in groups[:at]:
                items.update({length: count * n for length, n in slots.items()})
            refilled = best_fit(items, capacity)
            if sum(count for count, _ in refilled) >= opened:
                break
            groups = refilled + groups[at:]
    return [(count, sorted(slots.items(), reverse=True)) for count, slots in groups]


def _slots(plan: list[tuple[int, list[tuple[int, int]]]]) -> pd.DataFrame:
    """Where the items of each length go: from rank ``first`` on, ``count`` sequences from ``sequence`` on, at ``offset``."""
    rows, sequence, rank = [], 0, Counter()
    for count, slots in plan:
        offset = 0
        for length, copies in slots:
            rows.append((length, rank[length], count, sequence, offset))
            rank[length] += count * copies
            offset += length * copies
        sequence += count
    return pd.DataFrame(rows, columns=["length", "first", "count", "sequence", "offset"]).sort_values(["length", "first"])


def pack_documents(docs: DataFrame, tokenizer_file: str, id_col: str = "doc_id", text_col: str = "text", capacity: int = 4096, end_id: int = 1) -> DataFrame:
    """Place every document in a sequence of at most ``capacity`` tokens.

    Returns one row per piece: id, ``piece``, ``start``, ``length``,
    ``ids_crc32``, ``sequence_id``, ``offset``.  A document is its token ids and
    then ``end_id``; only one longer than ``capacity`` is cut.  A null or empty
    text is the end id alone.  Equal rows are packed as often as they occur.

    Tokens are counted where the texts lie.  The driver sees the histogram of
    lengths (``capacity`` numbers at most) and one count per partition; pieces
    then find their places by their rank among those of equal length.
    """
    with open(tokenizer_file, encoding="utf-8") as file:
        definition = file.read()
    found = stored(token_pieces(docs, id_col, text_col, definition, capacity, end_id), "token-pieces")
    ranked = stored(
        found.repartitionByRange("length", "_id", "piece", "start")
        .sortWithinPartitions("length", "_id", "piece", "start")
        .select("*", F.spark_partition_id().alias("_part"), F.monotonically_increasing_id().bitwiseAND(F.lit((1 << 33) - 1)).alias("_at")),
        "ranked-pieces",
    )
    histogram = {r["length"]: r["count"] for r in ranked.groupBy("length").count().collect()}
    sizes = {r["_part"]: r["count"] for r in ranked.groupBy("_part").count().collect()}
    before = np.zeros(max(sizes, default=0) + 2, np.int64)
    for part, n in sizes.items():
        before[part + 1] = n
    before = before.cumsum()
    lengths = np.array(sorted(histogram), np.int64)
    below = np.concatenate([[0], np.cumsum([histogram[x] for x in lengths])]).astype(np.int64)
    slots = {c: v.to_numpy(np.int64) for c, v in _slots(plan_sequences(histogram, capacity)).items()}
    # Slots are in order of length and rank, so one sorted key finds the slot of any item.
    slot_starts = below[np.searchsorted(lengths, slots["length"])] + slots["first"]

    @F.pandas_udf("sequence_id long, offset long")
    def place(length: pd.Series, part: pd.Series, at: pd.Series) -> pd.DataFrame:
        overall = before[part] + at.to_numpy()
        slot = np.searchsorted(slot_starts, overall, "right") - 1
        into = overall - slot_starts[slot]
        copy, sequence = np.divmod(into, slots["count"][slot])
        return pd.DataFrame({"sequence_id": slots["sequence"][slot] + sequence, "offset": slots["offset"][slot] + copy * length.to_numpy()})

    return ranked.withColumn("_place", place("length", "_part", "_at")).select(
        F.col("_id").alias(id_col), "piece", "start", "length", "ids_crc32", "_place.sequence_id", "_place.offset"
    )


def packed_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All ``documents`` packed into sequences of 4096 tokens."""
    return pack_documents(read_table(spark, tables_dir, "documents"), os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
