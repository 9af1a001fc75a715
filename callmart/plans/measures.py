"""Dashboard measures over call rows.

All measures share one shape: `groupBy(dimension).agg(partial measures)`,
then a label join on the (small) aggregated result rather than on the calls,
then formatting. Every aggregate is algebraic (count, count_if, sum, max),
so Spark combines it on the map side and a hot group (one queue taking a
tenth of all calls, the NULL agent) is reduced before the shuffle.

Distinct call counts are plain counts here because the call fact holds one
row per Interaction_Id and the bridge one row per (call, skill) pair; inputs
that may repeat a call must be deduplicated first (`distinct_calls`).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from callmart.functions.columns import UNKNOWN, hms_from_ms, mean_ms_as_hms

ID = "Interaction_Id"


def partial_measures() -> list[Column]:
    """Algebraic per-group state from which every call measure is derived."""
    return [
        F.count(ID).alias("total_calls"),
        F.count_if(F.col("Is_Answered") == 1).alias("answered_calls"),
        F.count_if(F.col("Is_Answered") == 0).alias("abandoned_calls"),
        F.sum("Call_Duration_Ms").alias("_sum_ms"),
        F.count("Call_Duration_Ms").alias("_n_ms"),
        F.max("Call_Duration_Ms").alias("_max_ms"),
        F.sum("Is_Incomplete_Record").alias("_incomplete"),
        F.sum("Is_Valid_Record").alias("_valid"),
    ]


def answer_rate() -> Column:
    """Answered share of calls, 0 to 1; NULL without calls."""
    return F.try_divide(F.col("answered_calls"), F.col("total_calls")).cast("double")


def avg_duration_hms() -> Column:
    return mean_ms_as_hms("_sum_ms", "_n_ms")


def avg_duration_seconds() -> Column:
    return F.try_divide(F.col("_sum_ms").cast("double"), F.col("_n_ms") * F.lit(1000.0))


def max_duration_hms() -> Column:
    return hms_from_ms("_max_ms")


def finished(agg: DataFrame) -> DataFrame:
    """Derive the displayed measures from the partial state."""
    return agg.withColumns(
        {
            "answer_rate": answer_rate(),
            "avg_duration_hms": avg_duration_hms(),
            "avg_duration_seconds": avg_duration_seconds(),
            "max_duration_hms": max_duration_hms(),
            "incomplete_records": F.coalesce(F.col("_incomplete"), F.lit(0)).cast("long"),
            "valid_duration_rate": F.try_divide(F.col("_valid"), F.col("total_calls")).cast("double"),
        }
    )


def overall(calls: DataFrame) -> DataFrame:
    """All measures over the calls as one row, also when there are none."""
    return finished(calls.agg(*partial_measures()))


def by(calls: DataFrame, keys: Sequence[str | Column]) -> DataFrame:
    """All measures per group; NULL keys form one group."""
    return finished(calls.groupBy(*keys).agg(*partial_measures()))


def labelled(
    measures: DataFrame, dim: DataFrame, id_col: str, label_col: str
) -> DataFrame:
    """Attach a dimension label by equal ID; NULL or unmatched IDs read
    `UNKNOWN`. Joined after aggregation, so the join sees one row per group."""
    labels = dim.select(id_col, label_col)
    return measures.join(labels, id_col, "left").withColumn(
        label_col, F.coalesce(F.col(label_col), F.lit(UNKNOWN))
    )
