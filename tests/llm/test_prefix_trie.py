"""The trie of conversation beginnings against a plain one in dictionaries.

All conversations are made up for the test.
"""

import hashlib
import random
from collections import defaultdict

import numpy as np
import pytest

from logtide.llm.list_ranking import steps_to_end
from logtide.llm.prefix_trie import end_digests, prefix_trie
from logtide.operators.running import XOR, running

KIND = "conv_id long, turn int, role string, text string, node string"


def plain_trie(turns, listed=()):
    """Per node: smallest id, depth, parent's smallest id, members, children, leaves, saved bytes, digest of ends."""
    said = defaultdict(list)
    for own in listed:
        said[own]
    for own, turn, role, text, *_ in turns:
        if own is not None:
            said[own].append((turn is not None, turn or 0, role or "", text or ""))
    members = defaultdict(set)
    paths = {own: tuple((role, text) for _, _, role, text in sorted(rows)) for own, rows in said.items()}
    for own, path in paths.items():
        for depth in range(len(path) + 1):
            members[path[:depth]].add(own)
    children = {n: sum(m[:-1] == n for m in members if m) for n in members}
    found = []
    for node, own in members.items():
        below = [n for n in members if n[: len(node)] == node]
        saved = sum((len(members[n]) - 1) * len(n[-1][1].encode()) for n in below if n)
        ends = ",".join(str(c) for c in sorted(own) if paths[c] == node)
        found.append((min(own), len(node), min(members[node[:-1]]) if node else None, len(own), children[node], sum(not children[n] for n in below), saved, hashlib.sha256(ends.encode()).hexdigest() if ends else None))
    return sorted(found, key=str)


def rows_of(trie):
    return sorted(map(tuple, trie.nodes.join(end_digests(trie.ends), "node", "left").drop("node").collect()), key=str)


@pytest.mark.parametrize("at_once", [1 << 16, 5])
def test_equals_plain_trie(spark, at_once):
    rng = random.Random(2)
    turns = [(c, t, rng.choice(["user", "bot"]), rng.choice(["a", "é", "long text"]), "x") for c in range(60) for t in range(rng.randrange(6))]
    turns += [(c, t, "user", "same", "x") for c in range(100, 140) for t in range(3)]  # many copies
    turns += [(200, t, "user", "over and over", "x") for t in range(150)]  # one long conversation
    turns += [(300, None, None, None, None), (300, 0, "user", None, None), (None, 1, "user", "nobody's", None)]
    listed = [*range(60), 999, None]
    found = prefix_trie(spark.createDataFrame(turns, KIND).repartition(4), spark.createDataFrame([(i,) for i in listed], "conv_id long"), at_once=at_once)
    assert rows_of(found) == plain_trie(turns, [i for i in listed if i is not None])


def test_repeated_turns_are_turns_and_text_ids_work(spark):
    turns = spark.createDataFrame([("b", 1, "user", "hi"), ("b", 1, "user", "hi"), ("a", 1, "user", "hi")], "conv_id string, turn int, role string, text string")
    assert sorted((r["id"], r["depth"], r["n_convs"]) for r in prefix_trie(turns).nodes.collect()) == [("a", 0, 2), ("a", 1, 2), ("b", 2, 1)]


def test_no_conversations_no_nodes(spark):
    trie = prefix_trie(spark.createDataFrame([], KIND))
    assert rows_of(trie) == [] and trie.ends.collect() == []


def test_list_places_do_not_depend_on_how_often_it_is_shortened(spark):
    order = np.random.default_rng(1).permutation(300).tolist()
    links = spark.createDataFrame(list(zip(order, [*order[1:], None], strict=True)), "item long, next long")
    assert dict(map(tuple, steps_to_end(links, 7).collect())) == {item: 299 - i for i, item in enumerate(order)}


def test_running_totals_over_many_partitions_and_batches(spark):
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "7")
    try:
        rows = [("a", i, i % 5) for i in range(200)] + [("b", 1, 9), ("c", 1, 4), ("c", 2, 1)]
        table = spark.createDataFrame(rows, "g string, i long, v long").repartition(3)
        for combine, add in ((running.__defaults__[1], lambda x, y: x + y), (XOR, lambda x, y: x ^ y)):
            want, total = {}, {}
            for g, i, v in rows:
                total[g] = want[g, i] = add(total.get(g, 0), v)
            assert {(r["g"], r["i"]): r["t"] for r in running(table, ["g", "i"], {"t": "v"}, by="g", combine=combine).collect()} == want
    finally:
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")
