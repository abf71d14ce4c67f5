"""Vector links against all pairs, compared directly."""

import numpy as np
import pytest

from logtide.llm import near_vectors as module
from logtide.llm.components import connected_components, local_components


def all_pairs(rows, cosine):
    links, parent = {i: 0 for i, _ in rows}, {i: i for i, _ in rows}

    def root(i):
        while parent[i] != i:
            i = parent[i]
        return i

    good = [(i, np.array(v, float)) for i, v in rows if v and all(e is not None and np.isfinite(e) for e in v) and any(v)]
    for k, (i, v) in enumerate(good):
        for j, w in good[:k]:
            if len(v) == len(w) and v @ w / np.linalg.norm(v) / np.linalg.norm(w) >= cosine:
                links[i] += 1
                links[j] += 1
                a, b = sorted((root(i), root(j)))
                parent[b] = a
    return {i: (links[i], root(i), root(i) == i) for i, _ in rows}


@pytest.mark.parametrize("tree", [20, 2000])
def test_links_equal_all_pairs(spark, monkeypatch, tree):
    monkeypatch.setattr(module, "TREE", tree)
    draw = np.random.default_rng(3)
    centres = draw.normal(size=(12, 8))
    rows = [(i, (centres[i % 12] + draw.normal(size=8) * 0.22).astype(np.float32).tolist()) for i in range(240)]
    rows += [(300 + i, rows[5][1]) for i in range(40)] + [(400, [2 * e for e in rows[7][1]])]
    rows += [(500, None), (501, []), (502, [0.0] * 8), (503, [float("nan")] * 8), (504, [float("inf")] + [1.0] * 7), (505, [None] + [1.0] * 7), (506, [1.0, 2.0]), (507, [1.0, 2.1])]
    vectors = spark.createDataFrame([(i, v, "x") for i, v in rows], "vec_id long, embedding array<float>, n string")
    got = {r["vec_id"]: (r["n_links"], r["component_id"], r["kept"]) for r in module.near_vectors(vectors).collect()}
    assert got == all_pairs(rows, 0.95)


@pytest.mark.parametrize("leaf", [2, 128])
def test_trees_lose_no_link(monkeypatch, leaf):
    monkeypatch.setattr(module, "LEAF", leaf)
    draw = np.random.default_rng(leaf)
    near = draw.normal(size=6) + draw.normal(size=(900, 6)) * 0.05
    x, y = (module.unit(np.concatenate([near[k::2], draw.normal(size=(700, 6)), near[:1].repeat(3, axis=0)])) for k in range(2))
    tree, other = module.cover_tree(x), module.cover_tree(y)
    assert tree.children
    for right, tree_right in ((x, tree), (y, other)):
        found, taken_whole = np.zeros((len(x), len(right)), int), 0
        for i, j, linked in module.linked(x, right, tree, tree_right, 0.95):
            found[np.ix_(i, j)] += 1 if linked is None else linked
            taken_whole += len(i) * len(j) if linked is None else 0
        assert (found == (x @ right.T >= 0.95)).all()
        assert taken_whole > 100_000


def test_text_ids_and_rows_without_id(spark):
    rows = [("b", [1.0, 0.1]), ("a", [1.0, 0.0]), ("c", [0.0, 1.0]), (None, [1.0, 0.0]), ("d", None)]
    got = {tuple(r) for r in module.near_vectors(spark.createDataFrame(rows, "vec_id string, embedding array<double>")).collect()}
    assert got == {("a", 1, "a", True), ("b", 1, "a", False), ("c", 0, "c", True), (None, 0, None, True), ("d", 0, "d", True)}


def test_a_large_group_of_near_copies(spark):
    draw = np.random.default_rng(8)
    vectors = [(i, (np.eye(8)[0] + draw.normal(size=8) * 0.01).tolist()) for i in range(3000)] + [(5000 + i, draw.normal(size=8).tolist()) for i in range(50)]
    got = {r["vec_id"]: (r["n_links"], r["component_id"], r["kept"]) for r in module.near_vectors(spark.createDataFrame(vectors, "vec_id long, embedding array<double>")).collect()}
    x = module.unit([v for _, v in vectors])
    links = (x @ x.T >= 0.95).sum(axis=1) - 1
    assert [got[i][0] for i, _ in vectors] == links.tolist()
    assert {got[i][1] for i in range(3000)} == {0}


def test_no_vectors(spark):
    assert module.near_vectors(spark.createDataFrame([], "vec_id long, embedding array<float>")).count() == 0


def test_components_of_a_long_chain(spark):
    chain = [(i + 1, i) for i in range(40)] + [(900, 901), (905, 905)]
    got = {r["id"]: r["component"] for r in connected_components(spark.createDataFrame(chain, "a long, b long")).collect()}
    assert got == {**dict.fromkeys(range(41), 0), 900: 900, 901: 900}
    a, b = np.array(chain[:40]).T
    assert (local_components(a, b, 41) == 0).all()
