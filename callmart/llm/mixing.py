"""Mixing of sources to target weights, with DataFrame functions only.

Sources form a tree: domains hold languages, languages hold sources. A token budget
flows down from the root by weight. A node never gets more than its documents can
give in the allowed number of epochs; what it cannot take goes to its siblings by
their weights, and only what all of them cannot take is left to the level above.
Each source then gives whole epochs and, for the rest of its budget, the first
documents of one more epoch in seeded order.
"""

from __future__ import annotations

from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from callmart.llm.tables import stored

#: Plans with more sources than this are joined by a shuffle, not broadcast.
BROADCAST_LEAVES = 50_000
#: The order of an epoch is cut into so many buckets, as a power of two, so that no
#: source has to be sorted as a whole.
BUCKET_BITS = 10
#: What stands between the names in a path, and for a null name.
STEP, NO_NAME = "\1", "\2"


def estimated_tokens(text: Column) -> Column:
    """About four bytes a token; nothing for null and empty texts."""
    return F.coalesce(F.ceil(F.octet_length(text) / 4), F.lit(0)).cast("long")


def source_budgets(supply: DataFrame, levels: list[str], weights: dict[tuple[str | None, ...], float], budget: Column) -> DataFrame:
    """`supply` (levels, `capacity`) with the `budget` of every source.

    `weights` has the weight of a node by its path from the root; nodes that it does
    not name weigh 1 and those of weight 0 get nothing. None in a path stands for any name;
    a path without it goes first, then the others in their order.
    """
    whole = {STEP.join(path): float(w) for path, w in weights.items() if None not in path}
    named = F.create_map(*[F.lit(x) for pair in whole.items() for x in pair]) if whole else None
    plan = supply.withColumn("budget", budget)
    for depth in range(1, len(levels) + 1):
        parent, node = levels[: depth - 1], levels[:depth]
        path = F.concat_ws(STEP, *node)
        found = [F.try_element_at(named, path)] if named is not None else []
        for names, w in weights.items():
            if None in names and len(names) == depth:
                fits = [F.col(level) == name for level, name in zip(node, names) if name is not None]
                found.append(F.when(reduce(and_, fits, F.lit(True)), float(w)))
        weight = F.coalesce(*found, F.lit(1.0))
        nodes = plan.groupBy(*node).agg(F.sum("capacity").alias("most"), F.first("budget").alias("share"))
        nodes = nodes.withColumn("weight", weight).withColumn("most", F.when(F.col("weight") > 0, F.col("most")).otherwise(0))
        # From the node that fills up first on, what is left is shared by the rest. The
        # share per weight rises while nodes fill up and falls afterwards.
        order = W.partitionBy(*parent).orderBy(F.coalesce(F.try_divide("most", "weight"), F.lit(0.0)), *node)
        full = F.sum("most").over(order) - F.col("most")
        rest = F.sum("weight").over(W.partitionBy(*parent)) - F.sum("weight").over(order) + F.col("weight")
        nodes = nodes.withColumn("rate", F.try_divide(F.col("share") - full, rest))
        rate = F.max("rate").over(W.partitionBy(*parent))
        nodes = nodes.select(*node, F.coalesce(F.least("most", F.col("weight") * rate), F.lit(0.0)).alias("budget"))
        plan = plan.drop("budget").join(nodes, node)
    return plan


def mix(
    docs: DataFrame,
    levels: dict[str, Column],
    weights: dict[tuple[str | None, ...], float],
    share: float,
    max_epochs: int = 1,
    seed: int = 0,
    tokens: Column | None = None,
) -> DataFrame:
    """The chosen documents, once for each `epoch` (from 0) that they are part of.

    `levels` names the tree from the root down, with an expression of each level over
    `docs`; a null is a node of its own. `share` is the budget as a part of all tokens
    and may exceed 1. A document is taken when the budget is not used up before it, so a
    source exceeds its budget by less than one document (or one group of rows with the
    same `doc_id`, which stand at the same place). A column named `epoch` is replaced,
    all others stay.
    """
    names = [f"_level{i}" for i in range(len(levels))]
    at = [F.coalesce(c.cast("string"), F.lit(NO_NAME)).alias(n) for n, c in zip(names, levels.values())]
    size = tokens if tokens is not None else estimated_tokens(F.col("text"))
    light = stored(docs.select(*at, F.col("doc_id").alias("_id"), size.alias("_tokens")), "mixing-sizes")

    supply = light.groupBy(*names).agg(F.sum("_tokens").cast("double").alias("supply"))
    total = light.agg(F.sum("_tokens")).first()[0] or 0
    budgets = source_budgets(
        supply.withColumn("capacity", F.col("supply") * max_epochs), names, weights, F.lit(float(share * total))
    )
    # Rounded, so that a source that is used up to the last token has no next epoch.
    rounds = F.coalesce(F.floor(F.try_divide(F.round("budget"), "supply")), F.lit(0)).cast("int")
    leaf = F.concat_ws(STEP, *names)
    plan = stored(
        budgets.select(
            leaf.alias("_leaf"), rounds.alias("_rounds"), (F.round("budget") - rounds * F.col("supply")).alias("_rest")
        ),
        "mixing-plan",
    )
    small = plan.count() <= BROADCAST_LEAVES
    place = F.shiftrightunsigned(F.xxhash64(F.lit(seed), "_rounds", "_id"), 1)

    def planned(rows: DataFrame, plan: DataFrame) -> DataFrame:
        rows = rows.withColumn("_leaf", leaf)
        return rows.join(F.broadcast(plan) if small else plan, "_leaf").withColumn("_place", place)

    def before(key: str) -> Column:
        """Tokens of the rows whose `key` comes earlier in their source."""
        return F.coalesce(F.sum("_tokens").over(W.partitionBy("_leaf").orderBy(key).rangeBetween(W.unboundedPreceding, -1)), F.lit(0))

    bucket = F.shiftright("_place", 63 - BUCKET_BITS)
    placed = planned(light, plan.where(F.col("_rest") > 0)).withColumn("_bucket", bucket)
    buckets = placed.groupBy("_leaf", "_rest", "_bucket").agg(F.sum("_tokens").alias("_tokens"))
    last = (
        buckets.withColumn("_before", before("_bucket"))
        .where(F.col("_before") < F.col("_rest"))
        .groupBy("_leaf")
        .agg(F.max_by(F.struct("_bucket", "_before"), "_bucket").alias("_last"))
        .select("_leaf", "_last.*")
    )
    cuts = (
        placed.select("_leaf", "_bucket", "_place", "_tokens", "_rest")
        .join(F.broadcast(last) if small else last, ["_leaf", "_bucket"])
        .groupBy("_leaf", "_place", "_rest", "_before")
        .agg(F.sum("_tokens").alias("_tokens"))
        .withColumn("_before", F.col("_before") + before("_place"))
        .where(F.col("_before") < F.col("_rest"))
    )
    cuts = cuts.groupBy("_leaf").agg(F.max("_place").alias("_cut"))
    plan = stored(plan.join(cuts, "_leaf", "left"), "mixing-cuts")

    epochs = F.col("_rounds") + F.when(F.col("_place") <= F.col("_cut"), 1).otherwise(0)
    # The whole row travels as one value, so that no column of it can clash.
    rows = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns if c != "epoch"]).alias("_row"), *at, F.col("doc_id").alias("_id"))
    return (
        planned(rows, plan)
        .withColumn("_epochs", epochs)
        .where(F.col("_epochs") > 0)
        .select("_row.*", F.explode(F.sequence(F.lit(0), F.col("_epochs") - 1)).alias("epoch"))
    )
