"""Star schema built from the raw layers: five dimensions, the call fact and
the call-to-skill bridge.

Every builder is a pure `DataFrame -> DataFrame` function over raw-layer rows
(`raw_key`, `payload`, ..., `last_arrival`). Payloads are typed on read with
a declared schema, so a missing field reads as NULL and never fails a build.
"""

from __future__ import annotations

import datetime as _dt
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from callmart.functions.columns import (
    clean_id,
    duration_ms,
    duration_seconds,
    flag_abandoned,
    flag_incomplete,
    flag_long_call,
    flag_valid,
    normalize_text,
    parse_instant,
)
from callmart.operators.keyed import latest_per_key

CONVERSATION_SCHEMA = (
    "conversationId string, startTime string, endTime string, "
    "participants array<struct<userId:string, queueId:string, divisionId:string, "
    "purpose:string, state:string, wrapupCodes:array<struct<code:string>>, "
    "skills:array<struct<id:string>>>>"
)
# Top-level conversation fields the call fact and the bridge read; merging
# only these gives the same fact while shuffling less of each record.
CONVERSATION_FIELDS = ("conversationId", "startTime", "endTime", "participants")

CALL_FACT_COLUMNS = (
    "Interaction_Id", "User_Id", "Queue_Id", "Division_Id", "WrapUpCode_Id", "Type_Appel",
    "Start_Time", "End_Time", "Call_Duration_Seconds", "Call_Duration_Ms", "Is_Answered",
    "Is_Long_Call", "Abandoned", "Is_Valid_Record", "Is_Incomplete_Record",
)
BRIDGE_COLUMNS = ("Interaction_Id", "Skill_Id", "Is_Incomplete_Record")
AUDIT_COLUMNS = ("etl_source", "etl_loaded_at")
CONVERSATIONS_RAW = "conversations_raw"


def audit_columns(df: DataFrame, source: str, loaded_at: _dt.datetime | None = None) -> DataFrame:
    """Append the source label and the load time (one value per run)."""
    ts = F.lit(loaded_at).cast("timestamp") if loaded_at is not None else F.current_timestamp()
    return df.withColumns({"etl_source": F.lit(source), "etl_loaded_at": ts})


@dataclass(frozen=True)
class DimensionSpec:
    """How one lookup entity becomes a dimension."""

    name: str
    raw_table: str
    schema: str
    id_col: str
    label_col: str
    columns: tuple[tuple[str, str], ...]  # (output column, expression kind)


def _dimension_expr(kind: str, doc: Column) -> Column:
    if kind == "id":
        return clean_id(doc["id"])
    if kind == "label":
        return normalize_text(doc["name"])
    if kind == "email":
        # Lowercased, but a NULL email still reads upper-case UNKNOWN.
        return normalize_text(doc["email"], lower=True)
    if kind == "division":
        return clean_id(doc["division"]["id"])
    raise ValueError(kind)


DIMENSIONS: dict[str, DimensionSpec] = {
    "users": DimensionSpec(
        "users", "users_raw",
        "id string, name string, email string, division struct<id:string>",
        "User_Id", "User_Name",
        (("User_Id", "id"), ("User_Name", "label"), ("User_Email", "email"), ("Division_Id", "division")),
    ),
    "queues": DimensionSpec(
        "queues", "queues_raw", "id string, name string, division struct<id:string>",
        "Queue_Id", "Queue_Name",
        (("Queue_Id", "id"), ("Queue_Name", "label"), ("Division_Id", "division")),
    ),
    "divisions": DimensionSpec(
        "divisions", "divisions_raw", "id string, name string",
        "Division_Id", "Division_Name", (("Division_Id", "id"), ("Division_Name", "label")),
    ),
    "skills": DimensionSpec(
        "skills", "skills_raw", "id string, name string",
        "Skill_Id", "Skill_Name", (("Skill_Id", "id"), ("Skill_Name", "label")),
    ),
    "wrapup_codes": DimensionSpec(
        "wrapup_codes", "wrapup_codes_raw", "id string, name string",
        "WrapUpCode_Id", "WrapUp_Label", (("WrapUpCode_Id", "id"), ("WrapUp_Label", "label")),
    ),
}
DIMENSION_OF_FEED = {
    "user_feed": "users", "queue_feed": "queues", "division_feed": "divisions",
    "skill_feed": "skills", "wrapup_feed": "wrapup_codes",
}


def dimension_rows(raw: DataFrame, spec: DimensionSpec, keep: tuple[str, ...] = ()) -> DataFrame:
    """Cleaned dimension columns of every raw document, before dedup, with the
    arrival of the document's last delivery and the columns `keep`."""
    doc = F.from_json("payload", spec.schema)
    cols = [_dimension_expr(kind, doc).alias(out) for out, kind in spec.columns]
    return raw.select(*cols, F.col("last_arrival").alias("_arrival"), *keep)


def build_dimension(raw: DataFrame, spec: DimensionSpec, loaded_at: _dt.datetime | None = None) -> DataFrame:
    """One row per cleaned ID: raw documents whose IDs clean to the same value
    collapse to the one whose last delivery arrived latest; NULL IDs are
    dropped."""
    rows = dimension_rows(raw, spec)
    dedup = latest_per_key(rows, [spec.id_col], F.col("_arrival")).drop("_arrival")
    return audit_columns(dedup, spec.raw_table, loaded_at)


def build_dim_users(raw: DataFrame, loaded_at=None) -> DataFrame:
    return build_dimension(raw, DIMENSIONS["users"], loaded_at)


def build_dim_queue(raw: DataFrame, loaded_at=None) -> DataFrame:
    return build_dimension(raw, DIMENSIONS["queues"], loaded_at)


def build_dim_division(raw: DataFrame, loaded_at=None) -> DataFrame:
    return build_dimension(raw, DIMENSIONS["divisions"], loaded_at)


def build_dim_skills(raw: DataFrame, loaded_at=None) -> DataFrame:
    return build_dimension(raw, DIMENSIONS["skills"], loaded_at)


def build_dim_qualification(raw: DataFrame, loaded_at=None) -> DataFrame:
    return build_dimension(raw, DIMENSIONS["wrapup_codes"], loaded_at)


def typed_conversations(raw: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Raw conversation documents typed by the conversation schema, with
    their raw key, last arrival and the columns `keep`."""
    # Conditions on `doc` stay above a generator; below it they would read each document,
    # and in reports write it, once more.
    return raw.select(
        "raw_key", "last_arrival", F.explode(F.array(F.from_json("payload", CONVERSATION_SCHEMA))).alias("doc"), *keep
    )


def call_rows(raw: DataFrame, with_skills: bool = False, keep: tuple[str, ...] = ()) -> DataFrame:
    """Call fact columns of every raw conversation document, before dedup, and those of
    its columns that `keep` names.

    Only the first participant counts, whatever its purpose. `_state` is its
    state as delivered; with `with_skills`, `_skills` holds its cleaned skill IDs.
    """
    doc = F.col("doc")
    p0 = F.get(doc["participants"], 0)
    start = parse_instant(doc["startTime"])
    end = parse_instant(doc["endTime"])
    rows = typed_conversations(raw, keep).select(
        doc["conversationId"].alias("Interaction_Id"),
        clean_id(p0["userId"]).alias("User_Id"),
        clean_id(p0["queueId"]).alias("Queue_Id"),
        clean_id(p0["divisionId"]).alias("Division_Id"),
        clean_id(F.get(p0["wrapupCodes"], 0)["code"]).alias("WrapUpCode_Id"),
        p0["purpose"].alias("Type_Appel"),
        start.alias("Start_Time"),
        end.alias("End_Time"),
        p0["state"].alias("_state"),
        F.col("last_arrival").alias("_arrival"),
        *keep,
        *([F.transform(p0["skills"], lambda s: clean_id(s["id"])).alias("_skills")] if with_skills else []),
    )
    seconds = duration_seconds("Start_Time", "End_Time")
    abandoned = flag_abandoned("_state")
    return rows.select(
        "Interaction_Id", "User_Id", "Queue_Id", "Division_Id", "WrapUpCode_Id", "Type_Appel",
        "Start_Time", "End_Time",
        seconds.alias("Call_Duration_Seconds"),
        duration_ms("Start_Time", "End_Time").alias("Call_Duration_Ms"),
        (F.lit(1) - abandoned).alias("Is_Answered"),
        flag_long_call(seconds).alias("Is_Long_Call"),
        abandoned.alias("Abandoned"),
        flag_valid(seconds).alias("Is_Valid_Record"),
        flag_incomplete("Interaction_Id", "User_Id", "Queue_Id", "Start_Time").alias("Is_Incomplete_Record"),
        "_arrival", "_state", *keep,
        *(["_skills"] if with_skills else []),
    )


def latest_call_order() -> Column:
    """Among rows of one call: greatest start time (NULL last), then latest
    arrival."""
    return F.struct(
        F.col("Start_Time").isNotNull(), F.col("Start_Time"), F.col("_arrival")
    )


def build_fact_calls(
    raw: DataFrame, loaded_at=None, audit: bool = True, keep: tuple[str, ...] = (), alone: bool = False
) -> DataFrame:
    """The call fact: one row per Interaction_Id, with the columns `keep` of the raw
    document that it comes from. With `alone`, no two documents of `raw` have the same
    Interaction_Id, so none are compared."""
    rows = call_rows(raw, keep=keep).drop("_state")
    fact = rows.where("Interaction_Id IS NOT NULL") if alone else latest_per_key(rows, ["Interaction_Id"], latest_call_order())
    fact = fact.drop("_arrival")
    return audit_columns(fact, CONVERSATIONS_RAW, loaded_at) if audit else fact


def calls_with_state(raw: DataFrame) -> DataFrame:
    """Agent and first-participant state, exactly as delivered, of every call."""
    rows = call_rows(raw).select("Interaction_Id", "User_Id", F.col("_state").alias("state"), "Start_Time", "_arrival")
    return latest_per_key(rows, ["Interaction_Id"], latest_call_order()).drop("Start_Time", "_arrival")


def calls_with_skill_ids(raw: DataFrame) -> DataFrame:
    """One row per call: the call fact columns and `Skill_Ids`, the distinct
    cleaned skills of every raw document of the call, which are exactly the
    call's bridge pairs. A call has only as many raw documents as its key
    has JSON spellings, so the per-call skill list stays small. Exploding
    `Skill_Ids` gives the call-skill pairs with the call's own measures in
    one aggregation, without joining the bridge back to the calls."""
    rows = call_rows(raw, with_skills=True).where(F.col("Interaction_Id").isNotNull())
    others = [c for c in rows.columns if c not in ("Interaction_Id", "_skills", "_state")]
    per_call = rows.groupBy("Interaction_Id").agg(
        F.max_by(F.struct(*others), latest_call_order()).alias("_row"),
        F.array_distinct(F.flatten(F.collect_list("_skills"))).alias("Skill_Ids"),
    )
    return per_call.select("Interaction_Id", "_row.*", "Skill_Ids").drop("_arrival")


def build_fact_call_skills(
    raw: DataFrame, loaded_at=None, audit: bool = True, keep: tuple[str, ...] = (), alone: bool = False
) -> DataFrame:
    """The call-to-skill bridge: every distinct cleaned skill of each
    conversation's first participant. A NULL skill ID is kept as one flagged
    row; a call without skills has no row. Of the raw columns `keep`, a pair has the
    least value. With `alone`, no two documents of `raw` have the same Interaction_Id."""
    doc = F.col("doc")
    skills = F.transform(F.get(doc["participants"], 0)["skills"], lambda s: clean_id(s["id"]))
    pairs = typed_conversations(raw, keep).select(
        doc["conversationId"].alias("Interaction_Id"), F.explode(F.array_distinct(skills)).alias("Skill_Id"), *keep
    )
    if not alone:
        pairs = pairs.groupBy("Interaction_Id", "Skill_Id").agg(*[F.min(c).alias(c) for c in keep]) if keep else pairs.distinct()
    bridge = pairs.withColumn("Is_Incomplete_Record", flag_incomplete("Interaction_Id", "Skill_Id"))
    return audit_columns(bridge, CONVERSATIONS_RAW, loaded_at) if audit else bridge
