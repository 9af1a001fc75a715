"""Near-duplicate vectors by an epsilon grid order join.

Vectors of one label are scaled to length 1 and sorted by the grid cells that they fall
into along the leading principal directions; a cell is as wide as the largest distance at
which vectors link. The sorted sequence is cut into blocks. Blocks that are provably too
far apart never meet; the others are joined recursively, halving both intervals and
skipping every pair of parts with a gap between them.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from callmart.llm.components import components, smallest_ids
from callmart.llm.tables import sampled, stored

#: Cosine from which two vectors link.
COSINE = 0.98
#: Vectors that the principal directions are taken from, and how many directions. Any
#: directions give the same links; good ones skip more.
SAMPLE = 5000
DIRECTIONS = 3
#: Vectors in a block, and in the parts that are compared outright.
BLOCK = 1024
PART = 128


def directions(vectors: np.ndarray) -> np.ndarray:
    """The leading principal directions of scaled vectors, as columns."""
    centred = vectors - vectors.mean(0)
    return np.linalg.eigh(centred.T @ centred)[1][:, ::-1][:, :DIRECTIONS]


def scaled(vector: np.ndarray | None) -> np.ndarray | None:
    """The vector at length 1; None if null, zero or with a null or non-finite component."""
    if vector is None:
        return None
    x = np.array([np.nan if v is None else v for v in vector], float)
    if not len(x) or not np.isfinite(x).all() or not x.any():
        return None
    x = x / np.abs(x).max()  # so that no square overflows or vanishes
    return x / np.linalg.norm(x)


def spanning(links: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For a link matrix between two sides, the first left row that each row reaches."""
    n = links.shape[0]
    left, right = np.arange(n), np.full(links.shape[1], n)
    while True:
        reached = np.where(links, left[:, None], n).min(0)
        back = np.minimum(left, np.where(links, reached, n).min(1))
        if (back == left).all() and (reached == right).all():
            return left, right
        left, right = back, reached


class Joined:
    """Links between two blocks: how many each vector has, and enough of them to join
    all that are linked."""

    def __init__(self, a: dict, b: dict, cosine: float):
        self.same, self.cosine, self.reach = a["block"] == b["block"], cosine, (2 - 2 * cosine) ** 0.5 + 1e-9
        self.keys = [x["key"] for x in a["vectors"]], [x["key"] for x in b["vectors"]]
        self.copies = [np.array([x["copies"] for x in side["vectors"]]) for side in (a, b)]
        self.data = [np.array([np.frombuffer(x["data"]) for x in side["vectors"]]) for side in (a, b)]
        self.spots = [np.array([x["spot"] for x in side["vectors"]]) for side in (a, b)]
        self.found = np.zeros(len(self.keys[0]), np.int64), np.zeros(len(self.keys[1]), np.int64)
        self.links: set[tuple[bytes, bytes]] = set()
        self.join(0, len(self.keys[0]), 0, len(self.keys[1]))

    def join(self, a: int, b: int, c: int, d: int) -> None:
        if self.same and c < a:
            return  # met the other way round
        left, right = self.spots[0][a:b], self.spots[1][c:d]
        gap = np.maximum(left.min(0) - right.max(0), right.min(0) - left.max(0))
        if np.linalg.norm(np.maximum(gap, 0)) > self.reach:
            return
        if max(b - a, d - c) > PART:
            halves = lambda x, y: [(x, (x + y) // 2), ((x + y) // 2, y)] if y - x > 1 else [(x, y)]
            for one in halves(a, b):
                for other in halves(c, d):
                    self.join(*one, *other)
            return
        links = self.data[0][a:b] @ self.data[1][c:d].T >= self.cosine
        once = self.same and a == c
        if once:
            np.fill_diagonal(links, False)
        self.found[0][a:b] += links @ self.copies[1][c:d]
        if not once:
            self.found[1][c:d] += self.copies[0][a:b] @ links
        if links.any():
            keys, others = self.keys[0][a:b], self.keys[1][c:d]
            left, right = spanning(links)
            self.links.update((keys[i], keys[r]) for i, r in enumerate(left.tolist()) if i != r)
            self.links.update((others[j], keys[r]) for j, r in enumerate(right.tolist()) if r < len(keys) and others[j] != keys[r])

    def rows(self) -> list[dict]:
        """Number of links by vector, then links without a number."""
        counts = [{"a": k, "b": k, "n": n} for keys, found in zip(self.keys, self.found) for k, n in zip(keys, found.tolist()) if n]
        return counts + [{"a": a, "b": b, "n": 0} for a, b in self.links]


def prepared(vectors: DataFrame) -> DataFrame:
    """`vec_id`, `key` (the same for equal vectors of a label), `data` and `spot`."""

    def scale(found: pd.Series, labels: pd.Series) -> pd.DataFrame:
        rows = []
        for vector, label in zip(found, labels):
            x = scaled(vector) if pd.notna(label) else None
            rows.append((None, None, None) if x is None else (xxhash.xxh3_128_digest(f"{label} ".encode() + (x + 0.0).tobytes()), x.tobytes(), len(x)))
        return pd.DataFrame(rows, columns=["key", "data", "size"])

    kind = "key binary, data binary, size int"
    rows = vectors.select("vec_id", "label", F.pandas_udf(scale, kind)("embedding", F.col("label").cast("string")).alias("x"))
    return stored(rows.select("vec_id", "label", "x.*"), "scaled-vectors")


def blocks_of(rows: DataFrame, cosine: float) -> DataFrame:
    """Blocks of distinct vectors, in grid order within their label and size."""
    distinct = (
        rows.where(F.col("key").isNotNull())
        .groupBy("key")
        .agg(F.first("label").cast("string").alias("label"), F.first("size").alias("size"), F.first("data").alias("data"), F.count("*").alias("copies"))
    )
    sample = [np.frombuffer(r.data) for r in sampled(rows.where("key is not null").select("key", "data"), "key", SAMPLE).collect()]
    longest = max(map(len, sample), default=0)
    axes = directions(np.array([x for x in sample if len(x) == longest])) if sample else np.zeros((0, 1))

    def place(data: pd.Series) -> pd.Series:
        spots = [np.frombuffer(d) for d in data]
        return pd.Series([x @ axes if len(x) == len(axes) else np.zeros(axes.shape[1]) for x in spots], dtype=object)

    width = (2 - 2 * cosine) ** 0.5
    spots = distinct.withColumn("spot", F.pandas_udf(place, "array<double>")("data"))
    cells = F.transform("spot", lambda s: F.floor(s / width))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, n, held = TaskContext.get().partitionId(), 0, []

        def block() -> pa.RecordBatch:
            spots = np.array([x["spot"] for x in held])
            row = {"block": part << 32 | n, "label": held[0]["label"], "size": held[0]["size"], "low": spots.min(0).tolist(), "high": spots.max(0).tolist()}
            row["vectors"] = [{k: x[k] for k in ("key", "copies", "data", "spot")} for x in held]
            return pa.RecordBatch.from_pylist([row], kind)

        for batch in batches:
            for x in batch.to_pylist():
                if held and (len(held) >= BLOCK or (x["label"], x["size"]) != (held[0]["label"], held[0]["size"])):
                    yield block()
                    n, held = n + 1, []
                held.append(x)
        if held:
            yield block()

    vector = pa.struct([("key", pa.binary()), ("copies", pa.int64()), ("data", pa.binary()), ("spot", pa.list_(pa.float64()))])
    kind = pa.schema(
        [("block", pa.int64()), ("label", pa.string()), ("size", pa.int32()), ("low", pa.list_(pa.float64())), ("high", pa.list_(pa.float64())), ("vectors", pa.list_(vector))]
    )
    ordered = spots.withColumn("cells", cells).repartitionByRange("label", "size", "cells", "key").sortWithinPartitions("label", "size", "cells", "key")
    schema = "block long, label string, size int, low array<double>, high array<double>, vectors array<struct<key:binary,copies:long,data:binary,spot:array<double>>>"
    return stored(ordered.drop("cells").mapInArrow(cut, schema), "vector-blocks")


def linked_vectors(vectors: DataFrame, cosine: float = COSINE) -> DataFrame:
    """One row per row of `vectors`: vec_id, n_links, component_id, kept.

    Vectors (`embedding`) link when their `label` and size are equal and their cosine is
    `cosine` or more. Null labels and vectors that are null, zero or hold a null or
    non-finite component link with nothing. Equal vectors are compared once and counted as
    often as they occur, rows that repeat an id included. `component_id` is the smallest
    `vec_id` that links lead to, the own one included, and `kept` marks its vector. Other
    columns are not looked at.
    """
    rows = prepared(vectors)
    blocks = blocks_of(rows, cosine)
    width = (2 - 2 * cosine) ** 0.5
    # Blocks meet where their ranges along the first direction come close.
    first, last = (F.floor(F.element_at(c, 1) / width).cast("long") for c in ("low", "high"))
    boxes = blocks.select("block", "label", "size", "low", "high", first.alias("first"), last.alias("last"))
    near = boxes.select("label", "size", F.col("block").alias("a"), F.col("low").alias("a_low"), F.col("high").alias("a_high"), F.explode(F.sequence("first", "last")).alias("cell"))
    far = boxes.select("label", "size", F.col("block").alias("b"), "low", "high", F.explode(F.sequence(F.col("first") - 1, F.col("last") + 1)).alias("cell"))
    gaps = F.zip_with(F.arrays_zip("a_low", "a_high"), F.arrays_zip("low", "high"), lambda x, y: F.greatest(x.a_low - y.high, y.low - x.a_high, F.lit(0.0)))
    apart = F.aggregate(gaps, F.lit(0.0), lambda total, gap: total + gap * gap)
    pairs = near.join(far, ["label", "size", "cell"]).where((F.col("a") <= F.col("b")) & (apart <= width**2 + 1e-9)).select("a", "b").distinct()

    def compare(one: pd.DataFrame, other: pd.DataFrame) -> pd.Series:
        sides = [frame.to_dict("records") for frame in (one, other)]
        return pd.Series([Joined(a, b, cosine).rows() for a, b in zip(*sides)], dtype=object)

    found = (
        pairs.join(blocks.select(F.col("block").alias("a"), F.struct("block", "vectors").alias("one")), "a")
        .join(blocks.select(F.col("block").alias("b"), F.struct("block", "vectors").alias("other")), "b")
        .select(F.inline(F.pandas_udf(compare, "array<struct<a:binary,b:binary,n:long>>")("one", "other")))
    )
    found = stored(found, "vector-links")
    roots = components(found.where("n = 0").select("a", "b"))
    counts = found.groupBy(F.col("a").alias("key")).agg(F.sum("n").alias("n"))
    copies = rows.where("key is not null").groupBy("key").agg((F.count("*") - 1).alias("others")).join(counts, "key", "left")
    copies = copies.select("key", (F.col("others") + F.coalesce("n", F.lit(0))).alias("n_links"))
    result = smallest_ids(rows.select("vec_id", "key").join(copies, "key", "left"), roots, "key", "vec_id")
    return result.select("vec_id", F.coalesce("n_links", F.lit(0)).alias("n_links"), "component_id", "kept")
