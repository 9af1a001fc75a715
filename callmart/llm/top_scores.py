"""Exact search for the vectors of highest inner product, in metric trees.

The components of all vectors become whole numbers, so that scores are exact. One more
component gives every vector the same length; the highest products then belong to the
nearest vectors, and the triangle inequality holds. Vectors are dealt into trees of
bounded size. A tree is a table of nodes (pages): each has a centre, a radius that covers
all below it, and its distance to the centre above, and each vector has its distance to the
centre of its page. A search opens the most promising node first and uses the stored
distances to leave out nodes and vectors before any distance to them is computed.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from callmart.llm.tables import stored

#: Components are multiplied by this and rounded down.
SCALE = 1024
#: Vectors in a tree, vectors in a page, nodes below a node, queries in a block.
TREE, PAGE, FANOUT, QUERIES = 8192, 1024, 8, 256


class MetricTree:
    """The nodes over a matrix of whole numbers, whose rows are put into page order."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray):
        exact = vectors.astype(float)
        self.largest = np.abs(exact).max()
        squares = (exact**2).sum(1)
        self.square = squares.max()
        self.points = np.hstack([exact, np.sqrt(np.maximum(self.square - squares, 0))[:, None]])
        self.order = np.arange(len(ids))
        self.to_centre = np.zeros(len(ids))
        # Of each node: centre, radius, distance to the centre above, first and last row, and
        # the nodes below with their centres, radii and distances side by side.
        self.nodes: list[tuple] = []
        self.grow(0, len(ids), None)
        self.ids, self.vectors, self.exact, self.points = ids[self.order], vectors[self.order], exact[self.order], None

    def grow(self, a: int, b: int, above: np.ndarray | None) -> int:
        rows = self.order[a:b]
        points = self.points[rows]
        centre = points[np.linalg.norm(points - points.mean(0), axis=1).argmin()]
        apart = np.linalg.norm(points - centre, axis=1)
        node = len(self.nodes)
        self.nodes.append(None)
        below: list[int] = []
        if b - a > PAGE:
            # Centres far from each other; every vector goes to the nearest.
            nearest, side = apart, np.zeros(b - a, int)
            for i in range(1, FANOUT):
                d = np.linalg.norm(points - points[nearest.argmax()], axis=1)
                side[d < nearest] = i
                nearest = np.minimum(d, nearest)
            if np.bincount(side).max() == b - a:
                side = np.arange(b - a) * FANOUT // (b - a)  # all in one place: any parts do
            by_side = np.argsort(side, kind="stable")
            self.order[a:b] = rows[by_side]
            ends = a + np.cumsum(np.bincount(side, minlength=FANOUT))
            below = [self.grow(x, y, centre) for x, y in zip([a, *ends.tolist()], ends.tolist()) if y > x]
        else:
            self.to_centre[a:b] = apart
        up = 0.0 if above is None else float(np.linalg.norm(centre - above))
        side_by_side = [np.array([self.nodes[n][i] for n in below]) for i in range(3)]
        self.nodes[node] = (centre, float(apart.max()), up, a, b, below, side_by_side)
        return node

    def search(self, query_id: int, query: np.ndarray, k: int) -> list[tuple[int, int]]:
        """The k best (score, vec_id) but for the query's own id, best first."""
        exact = query.astype(float)
        point = np.append(exact, 0.0)
        whole = (point**2).sum() + self.square
        slack = 1e-9 * whole + 1e-6  # distances are rounded, scores are not
        # Floating point gives exact products while every sum fits in 53 bits.
        fits = self.largest * np.abs(exact).max() * len(query) < 2**53
        vectors, query = (self.exact, exact) if fits else (self.vectors, query)
        best: list[tuple[int, int]] = []
        floor = -np.inf

        def most(distance: np.ndarray) -> np.ndarray:
            """The highest score at such a distance or beyond."""
            return (whole - np.maximum(distance, 0.0) ** 2) / 2 + slack

        heap = [(-np.inf, 0, float(np.linalg.norm(point - self.nodes[0][0])))]
        while heap:
            bound, node, distance = heapq.heappop(heap)
            if -bound < floor:
                break
            _, _, _, a, b, below, (centres, radii, ups) = self.nodes[node]
            if below:
                near = np.flatnonzero(most(np.abs(distance - ups) - radii) >= floor)
                apart = np.linalg.norm(centres[near] - point, axis=1)
                for n, d, m in zip(near.tolist(), apart.tolist(), most(apart - radii[near]).tolist()):
                    if m >= floor:
                        heapq.heappush(heap, (-m, below[n], d))
                continue
            near = np.flatnonzero(most(np.abs(distance - self.to_centre[a:b])) >= floor) + a
            scores = vectors[near] @ query
            high = np.flatnonzero((scores >= floor) & (self.ids[near] != query_id))
            if len(high):
                best += zip(scores[high].astype(np.int64).tolist(), self.ids[near[high]].tolist())
                best = sorted(best, key=lambda x: (-x[0], x[1]))[:k]
                if len(best) == k:
                    floor = best[-1][0]
        return best


def whole_numbers(vectors: pd.Series) -> pd.Series:
    """Scaled components as packed 64-bit integers; None for what takes no part."""
    rows = []
    for vector in vectors:
        x = np.array([np.nan if v is None else v for v in vector], float) if vector is not None else np.zeros(0)
        rows.append(np.floor(SCALE * x).astype(np.int64).tobytes() if len(x) and np.isfinite(x).all() else None)
    return pd.Series(rows, dtype=object)


def packed(rows: DataFrame, group: str) -> DataFrame:
    """One row for each group, with its ids and numbers."""
    return rows.groupBy("size", group).agg(F.collect_list(F.struct("vec_id", "numbers")).alias("vectors"))


def top_scores(vectors: DataFrame, is_query: Column, k: int = 10) -> DataFrame:
    """The k highest scores of every query: query_id, rank, vec_id, score.

    The score is the inner product of the scaled and rounded components. Ties go to the
    smaller `vec_id`. Every vector (`embedding`) of the query's size takes part but those of
    the query's own id; null vectors, null ids and vectors with null or non-finite components
    do not. Rows that repeat an id each count as candidates, and their results as queries are
    merged. Other columns only serve `is_query`.
    """
    numbers = F.pandas_udf(whole_numbers, "binary")("embedding")
    rows = stored(
        vectors.select("vec_id", F.coalesce(is_query, F.lit(False)).alias("is_query"), numbers.alias("numbers"))
        .where(F.col("vec_id").isNotNull() & F.col("numbers").isNotNull())
        .withColumn("size", F.octet_length("numbers")),
        "whole-vectors",
    )
    n_trees, n_blocks = (max(1, -(-rows.where(c).count() // size)) for c, size in ((F.lit(True), TREE), (F.col("is_query"), QUERIES)))
    dealt = lambda n: F.pmod(F.xxhash64("vec_id", "numbers"), F.lit(n)).cast("int")
    trees = packed(rows.withColumn("tree", dealt(n_trees)), "tree")
    queries = packed(rows.where("is_query").select("vec_id", "numbers", "size").distinct().withColumn("block", dealt(n_blocks)), "block")
    # Every block of queries goes to every tree of vectors of its size.
    queries = queries.withColumn("tree", F.explode(F.sequence(F.lit(0), F.lit(n_trees - 1))))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for vectors, wanted in zip(batch.column(0), batch.column(1)):
                vectors, wanted = vectors.as_py(), wanted.as_py()
                unpack = lambda side: np.array([np.frombuffer(x["numbers"], np.int64) for x in side])
                tree = MetricTree(np.array([x["vec_id"] for x in vectors]), unpack(vectors))
                found = [
                    (q["vec_id"], i, score)
                    for q, numbers in zip(wanted, unpack(wanted))
                    for score, i in tree.search(q["vec_id"], numbers, k)
                ]
                if found:
                    yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in zip(*found)], ["query_id", "vec_id", "score"])

    met = trees.select("size", "tree", "vectors").join(queries.select("size", "tree", F.col("vectors").alias("wanted")), ["size", "tree"])
    found = met.select("vectors", "wanted").mapInArrow(search, "query_id long, vec_id long, score long")
    order = W.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.select("query_id", F.row_number().over(order).alias("rank"), "vec_id", "score").where(F.col("rank") <= k)
