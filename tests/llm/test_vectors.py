"""Operators on embeddings, against brute force."""

from __future__ import annotations

import numpy as np
from pyspark.sql import functions as F

from callmart.llm import close_vectors, top_scores
from callmart.llm.components import components

KIND = "vec_id long, embedding array<float>, label int, key string, n_links string"


def vectors(spark, clusters=40, seed=0):
    """Clusters around the linking distance, exact copies, and odd rows."""
    dice = np.random.default_rng(seed)
    rows = []
    for _ in range(clusters):
        centre = dice.normal(size=8)
        rows += [centre + dice.normal(size=8) * dice.choice([0.0, 0.05, 0.1]) for _ in range(8)]
    rows = [[float(np.float32(x)) for x in r] for r in rows]
    table = [(i, r, i % 3 if i % 50 else None) for i, r in enumerate(rows)]
    odd = [None, [], [0.0] * 8, [None] * 8, [float("nan")] * 8, [float("inf")] * 8, [1.0, 2.0]]
    table += [(1000 + i, r, 0) for i, r in enumerate(odd)]
    return spark.createDataFrame([(*r, "mine", "mine") for r in table], KIND), table


def usable(table):
    return [r for r in table if r[1] and all(x is not None and np.isfinite(x) for x in r[1])]


def test_links_equal_brute_force(spark):
    df, table = vectors(spark)
    good = [(i, np.array(v), label) for i, v, label in usable(table) if label is not None and any(v)]
    links = {i: set() for i, *_ in table}
    for i, a, la in good:
        for j, b, lb in good:
            if i != j and la == lb and len(a) == len(b) and a @ b / (np.linalg.norm(a) * np.linalg.norm(b)) >= 0.98:
                links[i].add(j)
    root = {i: i for i in links}
    for _ in links:
        for i, others in links.items():
            root[i] = min([root[i], *(root[j] for j in others)])
    got = {r.vec_id: (r.n_links, r.component_id, r.kept) for r in close_vectors.linked_vectors(df).collect()}
    assert got == {i: (len(others), root[i], root[i] == i) for i, others in links.items()}
    assert sum(map(len, links.values())) > 100
    assert close_vectors.linked_vectors(df.limit(0)).count() == 0


def test_top_scores_equal_brute_force(spark):
    df, table = vectors(spark, seed=1)
    good = [(i, np.floor(1024 * np.array(v)).astype(int)) for i, v, _ in usable(table)]
    want = set()
    for i, a in good:
        if i % 20 == 0:
            scores = sorted((-int(a @ b), j) for j, b in good if j != i and len(a) == len(b))[:10]
            want |= {(i, n, j, -s) for n, (s, j) in enumerate(scores, start=1)}
    assert {tuple(r) for r in top_scores.top_scores(df, F.col("vec_id") % 20 == 0).collect()} == want
    assert top_scores.top_scores(df.limit(0), F.lit(True)).count() == 0


def test_trees_of_many_pages_prune_and_stay_exact():
    dice = np.random.default_rng(2)
    centres = dice.normal(size=(30, 16)) * 1000
    data = np.floor(np.repeat(centres, 100, 0) + dice.normal(size=(3000, 16)) * 20).astype(np.int64)
    data[:400] = data[0]  # more equal vectors than a page holds
    tree = top_scores.MetricTree(np.arange(3000), data)
    for q in range(0, 3000, 217):
        scores = data @ data[q]
        order = [i for i in np.lexsort((np.arange(3000), -scores)).tolist() if i != q][:10]
        assert tree.search(q, data[q], 10) == [(int(scores[i]), i) for i in order]


def test_components_of_long_paths_and_stars(spark):
    links = [(i, i + 1) for i in range(40)] + [(100, i) for i in range(101, 160)] + [(200, 201), (201, 200), (300, 300), (None, 5)]
    got = {r.node: r.root for r in components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert got == {**dict.fromkeys(range(41), 0), **dict.fromkeys(range(100, 160), 100), 200: 200, 201: 200}
