"""Global dashboard selections: name, calendar, outcome and skill filters.

Values of one filter are ORed and filters are ANDed; an unselected filter
keeps everything. Filters never add rows: labels come from many-to-one
joins, and the skill filter is a semi join, so a call with several selected
skills is kept once.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from callmart.functions.columns import UNKNOWN, calendar_fields

# (dimension name, ID column, label column) of the call's many-to-one links.
CALL_LABELS = (
    ("users", "User_Id", "User_Name"),
    ("queues", "Queue_Id", "Queue_Name"),
    ("divisions", "Division_Id", "Division_Name"),
    ("wrapup_codes", "WrapUpCode_Id", "WrapUp_Label"),
)


def left_label(rows: DataFrame, labels: DataFrame, id_col: str, label_col: str) -> DataFrame:
    """Left-join a label by ID; NULL or unmatched IDs read `UNKNOWN`. Spark
    broadcasts labels that turn out small, and splits IDs with very many rows."""
    return rows.join(labels, id_col, "left").withColumn(label_col, F.coalesce(F.col(label_col), F.lit(UNKNOWN)))


def label_calls(calls: DataFrame, dims: Mapping[str, DataFrame]) -> DataFrame:
    """Add User_Name, Queue_Name, Division_Name (by the call's own division)
    and WrapUp_Label to every call; NULL or unmatched IDs read `UNKNOWN`.
    One row per call, never more or fewer."""
    for name, id_col, label_col in CALL_LABELS:
        if name in dims:
            calls = left_label(calls, dims[name].select(id_col, label_col), id_col, label_col)
    return calls


def dims_for(selection: Mapping[str, Iterable | None], dims: Mapping[str, DataFrame]) -> dict[str, DataFrame]:
    """The dimensions whose label columns a selection filters on; a filter
    that names no label needs no label join."""
    wanted = {label for label, values in selection.items() if values is not None}
    return {name: dims[name] for name, _, label in CALL_LABELS if label in wanted and name in dims}


def _isin(col: str, values: Iterable) -> F.Column:
    return F.col(col).isin(list(values))


def filter_values(calls: DataFrame, selection: Mapping[str, Iterable | None]) -> DataFrame:
    """Keep rows whose column value is among the selected values, for every
    selected column. Matching is exact; a NULL value never matches."""
    cond = F.lit(True)
    for col, values in selection.items():
        if values is None:
            continue
        cond = cond & F.coalesce(_isin(col, values), F.lit(False))
    return calls.where(cond)


def with_calendar(calls: DataFrame, ts_col: str = "Start_Time") -> DataFrame:
    """Add CalendarDate, Date, Year, Month, Week and Hour from the call's
    start, all NULL when the start is NULL."""
    return calls.withColumns(calendar_fields(ts_col))


OUTCOME_VALUES = {"Answered": 1, "Abandoned": 0}


def filter_outcome(calls: DataFrame, outcomes: Iterable[str] | None) -> DataFrame:
    """The Answered / Abandoned filter: both or none keep every call."""
    chosen = {OUTCOME_VALUES[o] for o in (outcomes or ())}
    if not chosen or len(chosen) == len(OUTCOME_VALUES):
        return calls
    return calls.where(F.col("Is_Answered").isin(sorted(chosen)))


def selected_skill_pairs(bridge: DataFrame, dim_skills: DataFrame, names: Iterable[str]) -> DataFrame:
    """The bridge rows whose skill has one of the selected names."""
    return bridge.join(dim_skills.where(_isin("Skill_Name", names)), "Skill_Id", "left_semi")


def filter_skill(calls: DataFrame, bridge: DataFrame, dim_skills: DataFrame, names: Iterable[str] | None) -> DataFrame:
    """Keep calls having any selected skill, once each (a semi join)."""
    if names is None:
        return calls
    return calls.join(selected_skill_pairs(bridge, dim_skills, names), "Interaction_Id", "left_semi")


def in_interval(calls: DataFrame, lo, hi, ts_col: str = "Start_Time") -> DataFrame:
    """Calls whose start lies in [lo, hi); a NULL start is excluded. On a
    table stored with typed start times the predicate reaches the scan."""
    t = F.col(ts_col)
    return calls.where((t >= F.lit(lo).cast("timestamp")) & (t < F.lit(hi).cast("timestamp")))
