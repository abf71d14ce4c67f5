"""What conversations share from their first turn on: a trie of their beginnings, with totals for each subtree."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from typing import NamedTuple

import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logtide.llm.list_ranking import AT_ONCE, steps_to_end
from logtide.operators.running import XOR, running
from logtide.operators.tables import stored


class Trie(NamedTuple):
    """The nodes of a trie, and in which ``node`` each conversation ends (``id``, ``node``)."""

    nodes: DataFrame
    ends: DataFrame


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None, id_col: str = "conv_id", turn_col: str = "turn", role_col: str = "role", text_col: str = "text", at_once: int = AT_ONCE) -> Trie:
    """The trie of all conversations, one node for each distinct sequence of first turns.

    Columns of ``nodes``: ``node`` (a number), ``id`` (smallest id of a
    conversation that starts so), ``depth`` (turns), ``parent_id`` (the
    parent's ``id``; null at the root), ``n_convs``, ``n_children``, and over
    the node and all below it ``n_leaves`` and ``saved_bytes``: what storing
    each turn once instead of once per conversation saves, in bytes of text.

    Turns follow ``turn_col``, null first; turns with equal numbers follow a
    fixed order of their contents.  A null role or text is an empty one.
    Repeated rows are repeated turns.  Turns without a conversation id belong
    to no conversation and are left out.  ``conversations`` may list ids
    without turns, which end at the root.  Without any id there are no nodes.
    Other columns are ignored.

    Beginnings are told apart by 128-bit fingerprints, totalled along the
    sorted turns, so texts are hashed once and not moved.  An Euler tour then
    enters and leaves every node once, each step known from the node's family
    alone.  Ranking the tour as a linked list gives each step a place, and the
    difference of running totals between the two places of a node is the total
    of its subtree, however deep or wide it is.
    """
    content = [F.coalesce(F.col(c), F.lit("")) for c in (role_col, text_col)]
    number = turns.schema[turn_col].dataType
    said = turns.where(F.col(id_col).isNotNull()).select(
        F.col(id_col).alias("id"), F.col(turn_col).isNotNull().alias("numbered"), F.coalesce(F.col(turn_col), F.lit(0).cast(number)).alias("turn"),
        F.xxhash64(F.lit(1), *content).alias("x"), F.xxhash64(F.lit(2), *content).alias("y"), F.octet_length(content[1]).cast("long").alias("bytes"), F.lit(1).cast("long").alias("one"),
    )
    placed = running(stored(said, "turns"), ["id", "numbered", "turn", "x", "y"], {"depth": "one"}, by="id")
    hashed = placed.select("id", "depth", "bytes", F.xxhash64("depth", "x", "y").alias("x"), F.xxhash64("y", "depth", "x").alias("y"))
    begun = running(stored(hashed, "placed-turns"), ["id", "depth"], {"a": "x", "b": "y"}, by="id", combine=XOR)
    begun = begun.select("*", F.col("a").bitwiseXOR(F.col("x")).alias("parent_a"), F.col("b").bitwiseXOR(F.col("y")).alias("parent_b"))

    listed = begun.select("id", "depth", "a", "b")
    at_root = [F.lit(0).cast("long").alias(c) for c in ("depth", "a", "b")]
    if conversations is not None:
        listed = listed.union(conversations.where(F.col(id_col).isNotNull()).select(F.col(id_col), *at_root))
    ends = stored(listed.groupBy("id").agg(F.max(F.struct("depth", "a", "b")).alias("end")).select("id", "end.a", "end.b"), "conversation-ends")

    counts = [F.min("id").alias("id"), F.count(F.lit(1)).alias("n_convs")]
    below = begun.groupBy("depth", "a", "b").agg(*counts, F.max("bytes").alias("bytes"), F.min("parent_a").alias("parent_a"), F.min("parent_b").alias("parent_b"))
    # Children of one parent get numbers in a row.
    below = running(stored(below.withColumn("one", F.lit(1).cast("long")), "trie-nodes"), ["parent_a", "parent_b", "a", "b"], {"node": "one"}).drop("one")
    no_parent = [F.lit(None).cast("long").alias(c) for c in ("parent_a", "parent_b")]
    root = ends.agg(*counts).where("n_convs > 0").select(*at_root, "id", "n_convs", F.lit(0).cast("long").alias("bytes"), *no_parent, F.lit(0).cast("long").alias("node"))
    families = below.groupBy(F.col("parent_a").alias("a"), F.col("parent_b").alias("b")).agg(F.min("node").alias("first"), F.count(F.lit(1)).alias("n_children"))
    nodes = stored(below.unionByName(root).join(families, ["a", "b"], "left").na.fill(0, ["n_children"]), "trie-families")

    # Step 2 * node enters a node and the one after it leaves it.
    last = nodes.where("n_children > 0").select((F.col("first") + F.col("n_children") - 1).alias("node"), F.col("node").alias("parent"))
    enter = nodes.select((2 * F.col("node")).alias("item"), F.when(F.col("n_children") > 0, 2 * F.col("first")).otherwise(2 * F.col("node") + 1).alias("next"))
    onward = F.when(F.col("parent").isNotNull(), 2 * F.col("parent") + 1).when(F.col("node") > 0, 2 * F.col("node") + 2)
    leave = nodes.join(last, "node", "left").select(2 * F.col("node") + 1, onward)
    places = steps_to_end(stored(enter.union(leave), "euler-tour"), at_once)

    own = nodes.select("node", (F.col("n_children") == 0).cast("long").alias("leaf"), ((F.col("n_convs") - 1) * F.col("bytes")).alias("saved"))
    toured = places.select((-F.col("left")).alias("place"), F.floor(F.col("item") / 2).alias("node"), (F.col("item") % 2 == 0).alias("enters")).join(own, "node")
    toured = toured.select("place", "node", "enters", *[F.when(F.col("enters"), F.col(c)).otherwise(0).alias(c) for c in ("leaf", "saved")])
    totals = running(stored(toured, "tour-steps"), ["place"], {"leaves": "leaf", "all_saved": "saved"})
    # From before the node is entered to when it is left.
    spans = [F.sum(F.when(F.col("enters"), F.col(own) - F.col(total)).otherwise(F.col(total))).alias(name) for own, total, name in (("leaf", "leaves", "n_leaves"), ("saved", "all_saved", "saved_bytes"))]
    subtrees = totals.groupBy("node").agg(*spans)
    parents = nodes.select(F.col("a").alias("parent_a"), F.col("b").alias("parent_b"), F.col("id").alias("parent_id"))
    found = nodes.join(subtrees, "node").join(parents, ["parent_a", "parent_b"], "left")
    return Trie(
        found.select("node", "id", "depth", "parent_id", "n_convs", "n_children", "n_leaves", "saved_bytes"),
        ends.join(nodes.select("a", "b", "node"), ["a", "b"]).select("id", "node"),
    )


def end_digests(ends: DataFrame) -> DataFrame:
    """Per ``node`` the SHA-256 of the ids that end there, in order and joined by commas, to compare the tries of two runs.

    The ids are sorted across partitions and joined a batch at a time; a node's hash then
    takes in these pieces one after the other, so no task holds all of its ids.
    """

    def join(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for at, batch in enumerate(batches):
            ids = batch["id"].astype(str).groupby(batch["node"]).agg(",".join)
            yield pd.DataFrame({"node": ids.index, "part": TaskContext.get().partitionId(), "at": at, "ids": ids.to_numpy()})

    def digest(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        node, so_far = None, None
        for batch in batches:
            done = []
            for own, ids in zip(batch["node"].tolist(), batch["ids"], strict=True):
                if own == node:
                    so_far.update(b",")
                else:
                    if so_far:
                        done.append((node, so_far.hexdigest()))
                    node, so_far = own, hashlib.sha256()
                so_far.update(ids.encode())
            yield pd.DataFrame(done, columns=["node", "ends_sha256"])
        if so_far:
            yield pd.DataFrame([(node, so_far.hexdigest())], columns=["node", "ends_sha256"])

    pieces = stored(ends, "trie-ends").repartitionByRange("node", "id").sortWithinPartitions("node", "id").mapInPandas(join, "node long, part int, at long, ids string")
    return pieces.repartition("node").sortWithinPartitions("node", "part", "at").mapInPandas(digest, "node long, ends_sha256 string")
