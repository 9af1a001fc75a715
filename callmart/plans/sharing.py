"""Call data to share outside: agents under stand-in names, and no other personal data."""

from __future__ import annotations

import hashlib
import hmac
import secrets

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from callmart.functions.columns import UNKNOWN
from callmart.plans import layers, model, selection
from callmart.session import work_dir

EXTRACT_TABLE = "shareable_calls"
MEASURES = ("Start_Hour", "Call_Duration_Ms", "Is_Answered")


def stand_in(user_id: str, secret: bytes) -> Column:
    """A keyed hash (HMAC-SHA256) of each ID of a column; NULL stays NULL.

    It runs in Python because literals of a Spark expression show up in plans and event
    logs, and the secret must not.
    """

    @F.pandas_udf("string")
    def keyed(ids: pd.Series) -> pd.Series:
        known = {i: hmac.new(secret, i.encode(), hashlib.sha256).hexdigest() for i in ids.dropna().unique()}
        return ids.map(known).astype(object).where(ids.notna(), None)

    return keyed(F.col(user_id))


def with_skill_names(calls: DataFrame, skills: DataFrame) -> DataFrame:
    """`calls` (with `Skill_Ids`) and `Skill_Names`, sorted; a NULL or unmatched skill reads
    `UNKNOWN`, and a call without skills has none."""
    others = [c for c in calls.columns if c not in ("Interaction_Id", "Skill_Ids")]
    # A skill is wrapped, so that a NULL one differs from none at all.
    each = F.explode_outer(F.transform("Skill_Ids", lambda s: F.struct(s.alias("id")))).alias("skill")
    rows = calls.select("Interaction_Id", *others, each)
    named = rows.join(skills.select(F.col("Skill_Id").alias("_id"), "Skill_Name"), F.col("skill.id") == F.col("_id"), "left")
    name = F.when(F.col("skill").isNotNull(), F.coalesce("Skill_Name", F.lit(UNKNOWN)))
    return named.groupBy("Interaction_Id").agg(
        F.any_value(F.struct(*others)).alias("call"), F.array_sort(F.collect_list(name)).alias("Skill_Names")
    ).select("Interaction_Id", "call.*", "Skill_Names")


def shareable_calls(spark: SparkSession, feeds_dir: str, secret: bytes) -> DataFrame:
    """One row per call without any ID, name or address of a person; times are cut to the hour."""
    calls = model.calls_with_skill_ids(layers.conversations_raw(spark, feeds_dir)).select(
        "Interaction_Id", "User_Id", "Queue_Id", "Division_Id", "WrapUpCode_Id", "Skill_Ids",
        F.date_trunc("hour", "Start_Time").alias("Start_Hour"), "Call_Duration_Ms", "Is_Answered",
    )
    calls = with_skill_names(calls, layers.dimension(spark, feeds_dir, "skills"))
    labels = [(name, label) for name, _, label in selection.CALL_LABELS if name != "users"]
    calls = selection.label_calls(calls, {name: layers.dimension(spark, feeds_dir, name) for name, _ in labels})
    return calls.select(stand_in("User_Id", secret).alias("Agent_Ref"), *[label for _, label in labels], "Skill_Names", *MEASURES)


def shareable_call_extract(spark: SparkSession, feeds_dir: str, secret: str | None = None, out_dir: str | None = None) -> DataFrame:
    """Write the extract to a new folder and return it as written.

    The same `secret` gives an agent the same stand-in in every run, so that extracts can be
    put together; who lacks it can't tell whose a stand-in is. Without one, a new random
    secret serves this extract alone and is then forgotten.
    """
    if secret == "":
        raise ValueError("an empty secret hides nothing")
    key = secrets.token_bytes(32) if secret is None else secret.encode()
    path = f"{out_dir or work_dir(spark, 'shareable_calls')}/{EXTRACT_TABLE}"
    found = shareable_calls(spark, feeds_dir, key)
    found.write.parquet(path)
    return spark.read.schema(found.schema).parquet(path)
