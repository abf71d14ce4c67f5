"""Near-duplicate texts against a direct comparison of all pairs."""

import random
import re
from pathlib import Path

import numpy as np

from logtide.llm import shingles
from logtide.llm.shingles import near_duplicate_texts, near_duplicates_from_tables
from logtide.session import read_table


def expected(rows):
    sets, holders = {}, {}
    for i, text in rows:
        words = re.findall(r"[^\x20\x09-\x0D]+", "".join(c.lower() if c.isascii() else c for c in text or ""))
        sets[i] = {tuple(words[k : k + 5]) for k in range(max(1, len(words) - 4))} if words else set()
        for s in sets[i]:
            holders.setdefault(s, []).append(i)
    parent = {i: i for i in sets}

    def root(i):
        while parent[i] != i:
            i = parent[i]
        return i

    for i, own in sets.items():
        for j in {j for s in own for j in holders[s] if j < i}:
            both = len(own & sets[j])
            if 100 * both >= 75 * (len(own) + len(sets[j]) - both):
                a, b = sorted((root(i), root(j)))
                parent[b] = a
    return {i: (len(s), root(i)) for i, s in sets.items()}


def test_stored_documents(spark, tables_dir):
    rows = [tuple(r) for r in read_table(spark, tables_dir, "documents").select("doc_id", "text").collect()]
    got = {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in near_duplicates_from_tables(spark, tables_dir).collect()}
    assert got == expected(rows)


def test_small_rows(spark):
    # Words made up for this test.
    draw = random.Random(5)
    base = [f"w{draw.randrange(400)}" for _ in range(90)]
    rows = [(0, None), (1, ""), (2, " \n"), (3, "One two"), (4, "one\ttwo"), (5, "two one"), (6, "a b c d e"), (7, "A b  c d e"), (8, "x y " * 90_000)]
    for i in range(60):
        words = list(base)
        for _ in range(draw.randrange(5)):
            words[draw.randrange(len(words))] = f"v{draw.randrange(10**6)}"
        rows.append((100 + i, " ".join(words)))
    rows += [(200 + i, " ".join(base[:30] + [f"u{i}x{k}" for k in range(draw.randrange(1, 60))])) for i in range(40)]
    docs = spark.createDataFrame([(i, t, 1) for i, t in rows], "doc_id long, text string, own int")
    got = {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in near_duplicate_texts(docs).collect()}
    assert got == expected(rows)


def test_groups_of_many_blocks(spark, monkeypatch):
    """Near copies, texts that are almost near to them, and texts of one shared passage, over many small blocks."""
    monkeypatch.setattr(shingles, "BLOCK", 8)
    monkeypatch.setattr(shingles, "HUBS", 1)
    draw = random.Random(9)
    base = [f"w{draw.randrange(900)}" for _ in range(150)]
    rows = []
    for i in range(260):
        words = list(base)
        # Each changed word takes five shingles with it: few changes are near, about seven are at the limit.
        for _ in range(draw.choice([1, 2, 3, 6, 7, 8, 9])):
            words[draw.randrange(len(words))] = f"v{draw.randrange(10**6)}"
        rows.append((i, " ".join(words)))
    rows += [(1000 + i, " ".join([f"u{i}x{k}" for k in range(draw.randrange(60))] + base[20:80])) for i in range(80)]
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(4)
    got = {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in near_duplicate_texts(docs).collect()}
    assert got == expected(rows) and len({c for _, c in got.values()}) > 20


def test_no_documents(spark):
    assert near_duplicate_texts(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_disk_space(spark, monkeypatch):
    """However many hubs a text has, its set is sent to the nearest few, and no set stays on disk."""
    sent, write = [], shingles.stored

    def counted(df, name):
        result = write(df, name)
        if name == "shingle-pairs":
            sent.append(result.groupBy("own").count().agg({"count": "max"}).first()[0])
        return result

    monkeypatch.setattr(shingles, "stored", counted)
    # Words made up for this test.
    draw = random.Random(3)
    base = [f"w{k}" for k in range(200)]
    rows = []
    for i in range(80):
        words = list(base)
        for _ in range(4):
            words[draw.randrange(len(words))] = f"v{draw.randrange(10**6)}"
        rows.append((i, " ".join(words)))
    before = {t.name for t in spark.catalog.listTables()}
    warehouse = Path(spark.conf.get("spark.sql.warehouse.dir").removeprefix("file:"))
    folders = set(warehouse.glob("shingle_sets_*"))
    got = {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in near_duplicate_texts(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert got == expected(rows)
    assert sent == [shingles.NEAREST]
    assert {t.name for t in spark.catalog.listTables()} == before and set(warehouse.glob("shingle_sets_*")) == folders


def test_packed_sets():
    for n in (1, 2, 900):
        own = np.unique(np.append(np.random.default_rng(n).integers(0, 1 << 63, n - 1, np.uint64), np.uint64(2**64 - 1)))
        assert (shingles.unpacked_set(shingles.packed_set(own)) == own >> np.uint64(8)).all()
        assert len(shingles.packed_set(own)) == 7 * len(own)
