"""The trie of conversations: what they have in common from their first turn on.

Each distinct sequence of first turns is a node. Most of them belong to one conversation
alone, and need no grouping: a count-min sketch of all prefixes never counts too few, so
an estimate of one proves that a prefix occurs once. Such nodes are put out where they
are read. Only prefixes that may be shared are shuffled and grouped exactly.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from callmart.llm.bitmaps import bitmap, words_for
from callmart.llm.tables import stored

#: Counters of each of the sketch's two rows for each prefix, as long as there is room.
CELLS = 4
#: Range of conversation ids that are joined into one text before they are hashed.
ID_RANGE = 100_000
NO_ENDS = hashlib.sha256().hexdigest()


def numbered_turns(turns: DataFrame) -> DataFrame:
    """`conv_id`, `depth` (from 1), `role` and `text` of all turns, in order of `turn`.

    Null turns come first; turns of one number are ordered by role and text. Null roles
    and texts are empty. Rows without `conv_id` are left out.
    """
    text = [F.coalesce(c, F.lit("")).alias(c) for c in ("role", "text")]
    rows = turns.where("conv_id is not null").select("conv_id", "turn", *text)
    order = Window.partitionBy("conv_id").orderBy(F.col("turn").asc_nulls_first(), "role", "text")
    return rows.select("conv_id", F.row_number().over(order).alias("depth"), "role", "text")


def prefixes(turns: DataFrame, ids: DataFrame) -> DataFrame:
    """Every prefix of every conversation: `conv_id`, `depth`, `node` and `parent` (digests
    of 128 bits and the depth), `chars` of its last text, and whether it `ends` there.

    The digest of a prefix unites those of its turns, each taken with its place, so running
    totals give it, and texts are not shuffled again.
    """
    turn = [F.xxhash64(F.lit(salt), "depth", F.md5(F.concat_ws("\0", F.length("role"), "role", "text"))).alias(f"h{salt}") for salt in (1, 2)]
    hashed = turns.select("conv_id", "depth", F.length("text").alias("chars"), *turn)
    root = ids.select("conv_id", F.lit(0).alias("depth"), F.lit(0).alias("chars"), F.lit(0).alias("h1"), F.lit(0).alias("h2"))
    along = Window.partitionBy("conv_id").orderBy("depth")
    so_far = [F.expr(f"bit_xor(h{salt})").over(along).alias(f"h{salt}") for salt in (1, 2)]
    rows = root.unionByName(hashed).select(
        "conv_id", "depth", "chars", *so_far, F.lead("depth").over(along).isNull().alias("ends")
    )
    node = F.struct("depth", "h1", "h2")
    return rows.select("conv_id", "depth", "chars", "ends", node.alias("node"), F.lag(node).over(along).alias("parent"))


def cells(node: Column, n_words: int) -> list[Column]:
    """The counter of a node in each row of the sketch; the rows share one bitmap."""
    half = n_words * 32
    return [F.pmod(node[h], F.lit(half)) + row * half for row, h in enumerate(("h1", "h2"))]


def screened(rows: DataFrame) -> DataFrame:
    """`rows` of prefixes with `alone` and `parent_alone`: proven to occur only once.

    The sketch only needs to tell one from more, so a bit says whether a counter
    has passed one. Beyond the largest size it proves less, and more rows are grouped.
    """
    n_words = words_for(2 * CELLS * rows.count())
    counted = rows.select(F.explode(F.array(*cells(F.col("node"), n_words))).alias("cell")).groupBy("cell").count()
    word, bit = F.shiftright("cell", 6), F.expr("shiftleft(1L, cast(cell & 63 as int))")
    many = bitmap(counted.where("count > 1").select(word.alias("word"), bit.alias("bits")), n_words)
    shared = rows.sparkSession.sparkContext.broadcast(many)  # 32 MB at most

    def once(one: pd.Series, two: pd.Series) -> pd.Series:
        passed = [(shared.value[c >> 6] >> (c & 63)) & 1 for c in (one.to_numpy(np.int64), two.to_numpy(np.int64))]
        return pd.Series((passed[0] & passed[1]) == 0)

    proven = F.pandas_udf(once, "boolean")
    # The root is grouped even if it has one conversation only.
    return rows.withColumns({
        "alone": proven(*cells(F.col("node"), n_words)) & (F.col("depth") > 0),
        "parent_alone": proven(*cells(F.coalesce("parent", "node"), n_words)) & (F.col("depth") > 1),
    })


def id_digests(ends: DataFrame) -> DataFrame:
    """`node` and `ends_sha256`, the digest of its `conv_id` in order, joined by commas.

    Ids are first joined by ranges, so of a node with very many the last step reads few
    rows, one after the other.
    """
    ranges = (
        ends.groupBy("node", F.floor(F.col("conv_id") / ID_RANGE).alias("part"))
        .agg(F.array_join(F.sort_array(F.collect_list("conv_id")), ",").alias("ids"))
        .repartition("node")
        .sortWithinPartitions("node", "part")
    )

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        node, total = None, None
        for batch in batches:
            done = []
            for key, ids in zip(*(batch.column(c).to_pylist() for c in ("node", "ids"))):
                if key == node:
                    total.update(b",")
                else:
                    if node:
                        done.append((node, total.hexdigest()))
                    node, total = key, hashlib.sha256()
                total.update(ids.encode())
            yield packed(done)
        if node:
            yield packed([(node, total.hexdigest())])

    def packed(done: list[tuple[dict, str]]) -> pa.RecordBatch:
        kind = pa.struct([("depth", pa.int32()), ("h1", pa.int64()), ("h2", pa.int64())])
        return pa.RecordBatch.from_arrays(
            [pa.array([n for n, _ in done], kind), pa.array([d for _, d in done], pa.string())], ["node", "ends_sha256"]
        )

    return ranges.select("node", "ids").mapInArrow(digest, "node struct<depth:int,h1:long,h2:long>, ends_sha256 string")


def grouped(rows: DataFrame) -> DataFrame:
    """One row for each node that may be shared, with all but its parent's `conv_id`."""
    shared = rows.where(~F.col("alone"))
    own = shared.groupBy("node").agg(
        F.count("*").alias("n_convs"),
        F.min("conv_id").alias("conv_id"),
        F.first("parent").alias("parent"),
        F.first("parent_alone").alias("parent_alone"),
        F.first("chars").alias("chars"),
    )
    own = stored(own, "shared-prefixes")
    # A prefix that occurs once is the only one of its conversation below its parent.
    below = own.select("parent").union(rows.where("alone and not parent_alone").select("parent"))
    children = below.where("parent is not null").groupBy(F.col("parent").alias("node")).agg(F.count("*").alias("n_children"))
    nodes = stored(own.join(children, "node", "left").withColumn("n_children", F.coalesce("n_children", F.lit(0))), "trie-nodes")
    # Each node is counted in its smallest member; what that has from a node down is
    # then a sum along one conversation, and a node's subtree is the sum of its members.
    saved = (F.col("n_convs") - 1) * F.col("chars")
    counted = nodes.select("conv_id", F.col("node.depth").alias("depth"), saved.alias("saved"), (F.col("n_children") == 0).cast("long").alias("leaf"))
    tails = rows.where("alone and ends").select("conv_id", "depth", F.lit(0).alias("saved"), F.lit(1).alias("leaf"))
    none = F.lit(None).cast(shared.schema["node"].dataType)
    members = shared.select("conv_id", "depth", F.lit(0).alias("saved"), F.lit(0).alias("leaf"), "node")
    upward = Window.partitionBy("conv_id").orderBy(F.desc("depth")).rangeBetween(Window.unboundedPreceding, Window.currentRow)
    along = members.unionByName(counted.union(tails).withColumn("node", none)).select(
        "node", F.sum("saved").over(upward).alias("saved"), F.sum("leaf").over(upward).alias("leaf")
    )
    sums = along.where("node is not null").groupBy("node").agg(F.sum("saved").alias("saved_tokens"), F.sum("leaf").alias("n_leaves"))
    return nodes.join(sums, "node").join(id_digests(shared.where("ends")), "node", "left")


def prefix_trie(turns: DataFrame, ids: DataFrame | None = None) -> DataFrame:
    """The nodes of the trie of all conversations, from the root (depth 0) on.

    `turns` has `conv_id`, `depth` (1, 2, ...), `role` and `text`, as `numbered_turns` gives
    them; `ids` may name conversations (`conv_id`), so that those without turns count too.
    Returns `conv_id` (smallest member), `depth`, `parent_conv_id`, `n_convs`, `n_children`,
    `n_leaves` (childless nodes of the subtree), `saved_tokens` (characters that the
    subtree's conversations need not repeat) and `ends_sha256` (of the ids that end there).

    No conversations give no nodes, not even a root. A conversation's turns are ordered in
    one task, as digests that spill; those of a node never meet in one.
    """
    named = turns.select("conv_id") if ids is None else ids.select("conv_id").union(turns.select("conv_id"))
    rows = stored(screened(stored(prefixes(turns, named.where("conv_id is not null").distinct()), "prefixes")), "screened-prefixes")
    nodes = stored(grouped(rows), "counted-nodes")

    own_end = F.when(F.col("ends"), F.sha2(F.col("conv_id").cast("string").cast("binary"), 256)).otherwise(NO_ENDS)
    single = rows.where("alone").select(
        "conv_id", "depth", "parent", "parent_alone", F.lit(1).alias("n_convs"), (~F.col("ends")).cast("long").alias("n_children"),
        F.lit(1).alias("n_leaves"), F.lit(0).alias("saved_tokens"), own_end.alias("ends_sha256"),
    )
    shared = nodes.select(
        "conv_id", "node.depth", "parent", "parent_alone", "n_convs", "n_children", "n_leaves", "saved_tokens",
        F.coalesce("ends_sha256", F.lit(NO_ENDS)).alias("ends_sha256"),
    )
    every = single.union(shared)
    # Below a prefix that occurs once, all are of one conversation. The root has the
    # smallest id of all; only other parents are looked up.
    first = nodes.where("node.depth = 0").select("conv_id").first()
    root = F.lit(first.conv_id if first else None).cast("long")
    known = F.when(F.col("depth") == 1, root).when(F.col("depth") > 1, F.col("conv_id"))
    near = (F.col("depth") < 2) | F.col("parent_alone")
    parents = nodes.select(F.col("node").alias("parent"), F.col("conv_id").alias("parent_conv_id"))
    found = every.where(near).withColumn("parent_conv_id", known).unionByName(every.where(~near).join(parents, "parent"))
    longs = ["n_convs", "n_children", "n_leaves", "saved_tokens"]
    return found.select(
        F.col("conv_id").cast("long"), F.col("depth").cast("long"), F.col("parent_conv_id").cast("long"),
        *[F.col(c).cast("long") for c in longs], "ends_sha256",
    )
