"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from callmart.llm.tables import stored


def pointed_down(links: DataFrame) -> DataFrame:
    """Each link once, from its larger end `a` to its smaller end `b`."""
    return (
        links.where(F.col("a") != F.col("b"))
        .select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
        .distinct()
    )


def components(links: DataFrame) -> DataFrame:
    """`node` and `root` (the smallest node it reaches) for every node of `links` (a, b).

    Alternates two steps until nothing changes: every node hands its larger
    neighbours, then its smaller ones, over to its smallest neighbour. Each step
    only needs minima, so a node with very many links burdens no single task; the
    number of rounds grows with the logarithm of the longest path. Links with a null
    end and links of a node to itself are ignored.
    """
    links = stored(pointed_down(links), "links")
    before = None
    while True:
        both = links.union(links.select("b", "a"))
        least = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
        larger = both.join(least, "a").where(F.col("b") > F.col("a")).select(F.col("b").alias("a"), F.col("m").alias("b"))
        larger = pointed_down(larger)
        least = larger.groupBy("a").agg(F.min("b").alias("m"))
        smaller = larger.join(least, "a").select(F.explode(F.array("a", "b")).alias("a"), F.col("m").alias("b"))
        links = stored(pointed_down(smaller), "links")
        state = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before:
            break
        before = state
    roots = links.select(F.col("a").alias("node"), F.col("b").alias("root"))
    return roots.union(links.select(F.col("b").alias("node"), F.col("b").alias("root")).distinct())


def smallest_ids(rows: DataFrame, roots: DataFrame, key: str, row_id: str) -> DataFrame:
    """`rows` with `component_id`, the smallest `row_id` in the component of their `key`,
    and `kept`, whether it is their own.

    `roots` comes from `components`; keys that it lacks are components of their own. Rows
    without a key or an id are alone, and kept.
    """
    # A null key would otherwise gather all such rows in one place.
    alone = F.col(key).isNull() | F.col(row_id).isNull()
    rooted = rows.where(~alone).join(roots.withColumnRenamed("node", key), key, "left")
    rooted = rooted.withColumn("root", F.coalesce("root", key))
    least = rooted.groupBy("root").agg(F.min(row_id).alias("component_id"))
    found = rooted.join(least, "root").drop("root")
    found = found.unionByName(rows.where(alone).withColumn("component_id", F.col(row_id)))
    return found.withColumn("kept", F.coalesce(F.col(row_id) == F.col("component_id"), F.lit(True)))
