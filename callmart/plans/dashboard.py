"""All dashboard tiles under one selection, as one tidy table.

The call-grain tiles (day, hour, queue, agent, wrap-up) are computed by one
`GROUPING SETS` aggregation over the selected calls, so the calls are
scanned once and every tile is partially aggregated on the map side. The
KPI tile is a plain global aggregate (it must exist even without calls,
which grouping sets would not give), and the skill tile aggregates the
selected calls' bridge rows.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from callmart.functions.columns import UNKNOWN
from callmart.plans import measures, selection

TILE_COLUMNS = (
    "tile", "dim_id", "dim_label", "total_calls", "answered_calls", "answer_rate", "avg_duration_hms",
)


def _call_tiles():
    """(tile name, ID expression over the calls, labelling dimension or None)."""
    return (
        ("day", F.date_format("CalendarDate", "yyyy-MM-dd"), None),
        ("hour", F.col("Hour").cast("string"), None),
        ("queue", F.col("Queue_Id"), ("queues", "Queue_Id", "Queue_Name")),
        ("agent", F.col("User_Id"), ("users", "User_Id", "User_Name")),
        ("wrapup", F.col("WrapUpCode_Id"), ("wrapup_codes", "WrapUpCode_Id", "WrapUp_Label")),
    )


def _finish(m: DataFrame) -> DataFrame:
    return measures.finished(m).select(*TILE_COLUMNS)


def dashboard_tiles(
    calls: DataFrame,
    bridge: DataFrame,
    dims: Mapping[str, DataFrame],
    chosen: Mapping[str, Iterable],
) -> DataFrame:
    """Rows (tile, dim_id, dim_label, measures) for the tiles kpi, day, hour,
    queue, agent, skill and wrapup, over the calls the selection keeps.

    `chosen` maps any of the global filters to its selected values: the labels
    User_Name, Queue_Name, Division_Name, WrapUp_Label and Skill_Name, the calendar
    columns, and Is_Answered (1 or 0). A call is kept once if any of its skills is
    selected; the skill tile then lists the selected skills only.
    """
    chosen = dict(chosen)
    skill_names = chosen.pop("Skill_Name", None)
    # Only the labels the selection filters on are joined at call grain;
    # tile labels are attached after aggregation.
    labelled = selection.label_calls(selection.with_calendar(calls), selection.dims_for(chosen, dims))
    kept = selection.filter_values(labelled, chosen)
    if skill_names is not None:
        bridge = selection.selected_skill_pairs(bridge, dims["skills"], skill_names)
        kept = kept.join(bridge, "Interaction_Id", "left_semi")

    call_tiles = _call_tiles()
    tile_ids = {f"_{name}": expr for name, expr, _ in call_tiles}
    call_cols = ["Interaction_Id", "Is_Answered", "Call_Duration_Ms", "Is_Incomplete_Record", "Is_Valid_Record"]
    staged = kept.select(*call_cols, *[e.alias(k) for k, e in tile_ids.items()])
    keys = list(tile_ids)
    grouped = staged.groupingSets([[k] for k in keys], *keys).agg(
        *measures.partial_measures(), *[F.grouping(k).alias(f"g{k}") for k in keys]
    )
    tile = F.lit(None).cast("string")
    dim_id = F.lit(None).cast("string")
    for name, _, _ in reversed(call_tiles):
        grouped_here = F.col(f"g_{name}") == 0
        tile = F.when(grouped_here, F.lit(name)).otherwise(tile)
        dim_id = F.when(grouped_here, F.col(f"_{name}")).otherwise(dim_id)
    per_tile = grouped.withColumns({"tile": tile, "dim_id": dim_id})

    # Labels are attached to the aggregated rows, one lookup per tile.
    label_rows = [
        dims[dim].select(F.lit(name).alias("tile"), F.col(id_col).alias("dim_id"), F.col(label_col).alias("dim_label"))
        for name, _, link in call_tiles
        if link is not None
        for dim, id_col, label_col in [link]
    ]
    label_rows.append(
        dims["skills"].select(F.lit("skill").alias("tile"), F.col("Skill_Id").alias("dim_id"),
                              F.col("Skill_Name").alias("dim_label"))
    )
    labels = label_rows[0]
    for lr in label_rows[1:]:
        labels = labels.unionByName(lr)

    skill_pairs = bridge.select("Interaction_Id", "Skill_Id").join(
        kept.select(*call_cols), "Interaction_Id", "inner"
    )
    skill_tile = skill_pairs.groupBy(F.col("Skill_Id").alias("dim_id")).agg(*measures.partial_measures()).withColumn(
        "tile", F.lit("skill")
    )
    kpi = kept.agg(*measures.partial_measures()).withColumns(
        {"tile": F.lit("kpi"), "dim_id": F.lit(None).cast("string")}
    )

    partial_cols = ["tile", "dim_id", "total_calls", "answered_calls", "abandoned_calls",
                    "_sum_ms", "_n_ms", "_max_ms", "_incomplete", "_valid"]
    tiles = per_tile.select(*partial_cols).unionByName(skill_tile.select(*partial_cols))
    tiles = tiles.join(labels, ["tile", "dim_id"], "left").withColumn(
        "dim_label",
        F.when(F.col("tile").isin("day", "hour"), F.lit(None).cast("string")).otherwise(
            F.coalesce(F.col("dim_label"), F.lit(UNKNOWN))
        ),
    )
    kpi = kpi.select(*partial_cols).withColumn("dim_label", F.lit(None).cast("string"))
    return _finish(tiles.unionByName(kpi))
