"""Pairs of vectors above a cosine, found by comparing cover trees and never one vector with all."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logtide.llm.components import connected_components, local_components
from logtide.operators.tables import stored
from logtide.session import read_table

#: Vectors and numbers that a tree holds at most, and cells at most that the whole set is parted into.
TREE, NUMBERS, CELLS = 1 << 14, 1 << 20, 1024
#: Nodes with so few vectors have no children.
LEAF = 128
#: Vectors that are compared with others at once.
BLOCK = 512


def unit(vectors: list) -> np.ndarray:
    x = np.array(list(vectors), np.float64)
    return x / np.linalg.norm(x, axis=1, keepdims=True)


@dataclass
class Node:
    """A centre, the vectors around it and how far the farthest lies."""

    centre: int
    members: np.ndarray
    radius: float
    children: list[Node] = field(default_factory=list)


def distances(x: np.ndarray, y: np.ndarray) -> np.ndarray:
    """Distance of each row of ``x`` to each of ``y``, all of length 1."""
    return np.sqrt(np.maximum(2 - 2 * (x @ y.T), 0))


def covered(x: np.ndarray, members: np.ndarray, reach: float) -> list[np.ndarray]:
    """``members`` in groups that lie within ``reach`` of their first, and one group of those with few others near.

    The scattered ones stay together because comparing them directly is cheaper
    than many tiny nodes.  Returns no groups where all are scattered.
    """
    groups, scattered, left = [], [], members
    while len(left):
        head = left[:BLOCK]
        near, free, centres = distances(x[head], x[head]) <= reach, np.ones(len(head), bool), []
        for i in range(len(head)):
            if free[i]:
                free &= ~near[i]
                if near[i].sum() > 1 + len(head) // 64:
                    centres.append(i)
        nearest = np.full(len(left), -1)
        if centres:
            away = distances(x[left], x[head[centres]])
            away[centres, np.arange(len(centres))] = -1
            nearest = np.where(away.min(axis=1) <= reach, away.argmin(axis=1), -1)
            groups += [np.append(head[c], left[(nearest == k) & (left != head[c])]) for k, c in enumerate(centres)]
        scattered.append(head[nearest[: len(head)] < 0])
        left = left[len(head) :][nearest[len(head) :] < 0]
    rest = np.concatenate(scattered)
    return [*groups, rest] if groups and len(rest) else groups


def cover_tree(x: np.ndarray) -> Node:
    """Nested nodes: each level covers its parent's vectors with half the radius of the one above."""

    def node(members: np.ndarray, reach: float) -> Node:
        radius = float(distances(x[members], x[members[:1]]).max())
        own = Node(members[0], members, radius)
        if len(members) > LEAF and radius > 1e-6:
            reach = min(reach, radius) / 2
            own.children = [node(group, reach) for group in covered(x, members, reach)]
        return own

    return node(np.arange(len(x)), np.inf)


def linked(x: np.ndarray, y: np.ndarray, tree_x: Node, tree_y: Node, cosine: float) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray | None]]:
    """Blocks of rows of ``x``, rows of ``y`` and which of them reach ``cosine``; None where all do.

    Descends both trees at once.  Two nodes are left when even their nearest
    vectors can't be near enough, and taken whole when even their farthest are;
    the small term covers rounding.
    """
    apart, rounding = np.sqrt(2 - 2 * cosine), 1e-7
    open_ = [(tree_x, tree_y)]
    while open_:
        a, b = open_.pop()
        if not a.children and not b.children:
            for start in range(0, len(a.members), BLOCK):
                rows = a.members[start : start + BLOCK]
                yield rows, b.members, x[rows] @ y[b.members].T >= cosine
            continue
        down_a, down_b = a.children or [a], b.children or [b]
        between = distances(x[[n.centre for n in down_a]], y[[n.centre for n in down_b]])
        reach = np.array([n.radius for n in down_a])[:, None] + np.array([n.radius for n in down_b])
        whole = between + reach <= apart - rounding
        for i, j in zip(*np.nonzero(whole), strict=True):
            yield down_a[i].members, down_b[j].members, None
        open_ += [(down_a[i], down_b[j]) for i, j in zip(*np.nonzero(~whole & (between - reach <= apart + rounding)), strict=True)]


def near_vectors(vectors: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding", cosine: float = 0.95) -> DataFrame:
    """Per row: id, ``n_links`` (other rows at ``cosine`` or more), ``component_id`` and ``kept``.

    ``component_id`` is the smallest id reachable over links; ``kept`` marks
    the row that has it.  Vectors that are null or empty, have no length or
    hold a null or a value that isn't finite link with nothing.  Only vectors
    of equal dimension are compared.  Rows that share an id are separate rows
    of one component.  A row without an id links with nothing, has no component
    and is kept.  Ids may be numbers or text.

    Equal vectors are first reduced to one with a count.  The others are dealt
    to the nearest of at most ``CELLS`` pivots, and a cell's vectors to trees
    of about ``TREE``, fewer if they are long; cells too far apart never meet.
    Each pair of trees returns one row per linked vector, not the pairs
    themselves.
    """
    values = F.transform(F.col(vector_col), lambda v: v.cast("double"))
    usable = F.coalesce(
        (F.size(values) > 0) & F.forall(values, lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) < float("inf"))) & F.exists(values, lambda v: v != 0), F.lit(False)
    )
    # Scaled by the largest value, so that squares of extreme values stay finite.
    scaled = F.transform(values, lambda v: v / F.array_max(F.transform(values, F.abs)))
    rows = stored(vectors.select(F.col(id_col).alias("id"), F.when(usable & F.col(id_col).isNotNull(), scaled).alias("v")), "vectors")
    distinct = stored(rows.where("v IS NOT NULL").groupBy("v").agg(F.min("id").alias("own"), F.count(F.lit(1)).alias("n")), "distinct-vectors")
    total, longest = distinct.agg(F.count(F.lit(1)), F.coalesce(F.max(F.size("v")), F.lit(1))).first()
    size_limit = max(1, min(TREE, NUMBERS // longest))
    pivots = [r["v"] for r in distinct.orderBy(F.xxhash64("own")).limit(min(CELLS, -(-total // size_limit))).collect()]
    kind = vectors.schema[id_col].dataType.simpleString()
    centres = {d: unit([p for p in pivots if len(p) == d]) for d in {len(p) for p in pivots}}
    offsets = dict(zip(centres, np.cumsum([0, *map(len, centres.values())]), strict=False))

    def to_cells(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            batch["cell"], batch["away"] = -1 - batch["v"].map(len), 2.0
            for d, c in centres.items():
                own = np.flatnonzero(batch["v"].map(len) == d)
                if len(own):
                    dots = unit(batch["v"].iloc[own]) @ c.T
                    batch.iloc[own, batch.columns.get_loc("cell")] = dots.argmax(axis=1) + offsets[d]
                    batch.iloc[own, batch.columns.get_loc("away")] = np.sqrt(np.maximum(2 - 2 * dots.max(axis=1), 0))
            yield batch

    dealt = stored(distinct.mapInPandas(to_cells, f"v array<double>, own {kind}, n long, cell long, away double"), "vector-cells")
    cells = {r["cell"]: (r["size"], r["radius"]) for r in dealt.groupBy("cell").agg(F.count(F.lit(1)).alias("size"), F.max("away").alias("radius")).collect()}
    trees = {cell: -(-size // size_limit) for cell, (size, _) in cells.items()}
    apart = np.sqrt(2 - 2 * cosine) + 1e-7
    where = {offsets[d] + i: v for d, c in centres.items() for i, v in enumerate(c)}

    def may_meet(a: int, b: int) -> bool:
        if a == b:
            return True
        if a not in where or b not in where or len(where[a]) != len(where[b]):
            return False
        return np.sqrt(max(0, 2 - 2 * where[a] @ where[b])) <= cells[a][1] + cells[b][1] + apart

    partners = {a: [b for b in cells if may_meet(a, b)] for a in cells}

    def to_pairs(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for cell, rows in batch.groupby("cell"):
                tree = pd.util.hash_array(rows["own"].to_numpy()) % np.uint64(trees[cell])
                mine = [(int(cell), int(t)) for t in tree]
                for theirs in ((other, number) for other in partners[cell] for number in range(trees[other])):
                    pairs = ["{0[0]}.{0[1]} {1[0]}.{1[1]}".format(*sorted((m, theirs))) for m in mine]
                    side = [0 if m == theirs else 1 if m < theirs else 2 for m in mine]
                    yield pd.DataFrame({"pair": pairs, "side": side, "v": rows["v"], "own": rows["own"], "n": rows["n"]})

    def compare(group: pd.DataFrame) -> pd.DataFrame:
        group = group.sort_values("own")
        # Side 0: a tree that meets itself.
        one = group["side"].iloc[0] == 0
        sides = [group, group] if one else [group[group["side"] == 1], group[group["side"] == 2]]
        own = group["own"].to_numpy() if one else np.concatenate([s["own"] for s in sides])
        links, root = np.zeros(len(own), np.int64), np.arange(len(own))
        if not sides[0].empty and not sides[1].empty:
            x, y = (unit(s["v"]) for s in sides)
            tree_x = cover_tree(x)
            tree_y = tree_x if one else cover_tree(y)
            n, shift = [s["n"].to_numpy() for s in sides], 0 if one else len(x)
            for i, j, near in linked(x, y, tree_x, tree_y, cosine):
                if near is None:
                    links[i] += n[1][j].sum() - (n[0][i] * np.isin(i, j) if one else 0)
                    if not one:
                        links[shift + j] += n[0][i].sum()
                    a, b = np.append(i, np.full(len(j), i[0])), shift + np.append(np.full(len(i), j[0]), j)
                else:
                    if one:
                        near &= i[:, None] != j
                    some = near.any(axis=1)
                    i, near = i[some], near[some]
                    links[i] += near @ n[1][j]
                    if not one:
                        links[shift + j] += n[0][i] @ near
                    # Links inside a component that is already known add nothing to it.
                    at = np.nonzero(near & (root[i][:, None] != root[shift + j]))
                    a, b = i[at[0]], shift + j[at[1]]
                if (root[a] != root[b]).any():
                    root = local_components(root[a], root[b], len(own))[root]
        found = pd.DataFrame({"own": own, "links": links, "root": own[root]})
        return found[found["links"] > 0]

    found = stored(
        dealt.mapInPandas(to_pairs, f"pair string, side int, v array<double>, own {kind}, n long").groupBy("pair").applyInPandas(compare, f"own {kind}, links long, root {kind}"),
        "vector-links",
    )
    components = connected_components(found.select(F.col("own").alias("a"), F.col("root").alias("b")))
    links = found.groupBy("own").agg(F.sum("links").alias("links"))
    classes = distinct.join(links, "own", "left").join(components.withColumnRenamed("id", "own"), "own", "left")
    judged = rows.join(classes.select("v", "own", "n", "links", "component"), "v", "left")
    component = F.coalesce("component", "own", "id")
    return judged.select(
        F.col("id").alias(id_col),
        (F.coalesce("links", F.lit(0)) + F.coalesce("n", F.lit(1)) - 1).cast("long").alias("n_links"),
        component.alias("component_id"),
        F.col("id").eqNullSafe(component).alias("kept"),
    )


def near_vectors_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Links and components among all ``embeddings`` at a cosine of 0.95."""
    return near_vectors(read_table(spark, tables_dir, "embeddings"))
