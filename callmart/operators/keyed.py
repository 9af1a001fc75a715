"""Keyed operators for curated tables: latest row per key and upserts.

`latest_per_key` is an aggregation (`max_by` over a struct of the row),
which Spark aggregates partially on the map side; a hot key is therefore
reduced before the shuffle instead of being sorted whole in one task, as a
`row_number()` window would require.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def latest_per_key(df: DataFrame, keys: Sequence[str], order: Column) -> DataFrame:
    """One row per key: the row with the greatest `order` value.

    Rows with a NULL in any key are dropped first; they would otherwise all
    hash to a single task. Column order and types are preserved.
    """
    keys = list(keys)
    others = [c for c in df.columns if c not in keys]
    not_null = F.lit(True)
    for k in keys:
        not_null = not_null & F.col(k).isNotNull()
    packed = df.where(not_null).groupBy(*keys).agg(
        F.max_by(F.struct(*others), order).alias("_row")
    )
    return packed.select(*keys, "_row.*").select(*df.columns)


def upsert_rows(target: DataFrame | None, batch: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Insert new keys and replace whole rows of existing keys; never delete.

    Rows of `batch` with a NULL key are not written.
    """
    keys = list(keys)
    not_null = F.lit(True)
    for k in keys:
        not_null = not_null & F.col(k).isNotNull()
    batch = batch.where(not_null)
    if target is None:
        return batch
    kept = target.join(batch.select(*keys), keys, "left_anti")
    return kept.unionByName(batch.select(*target.columns))
