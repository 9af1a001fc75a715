"""Compose feeds, raw layers and the star schema from a folder of landed
feed tables.

These are the batch entry points that analytic queries start from: each
returns a lazy DataFrame whose work scales with the feeds it reads.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from callmart.operators.merge import latest_fields, merge_documents
from callmart.plans import model
from callmart.sources.feeds import FEEDS, loadable_records, read_feed, spread


def raw_layer(
    spark: SparkSession, feeds_dir: str, table: str, fields: tuple[str, ...] | None = None
) -> DataFrame:
    """The raw layer of one feed, merged from all of its landed records; with
    `fields`, only those top-level fields of it."""
    feed = FEEDS[table]
    records = loadable_records(spread(read_feed(spark, feeds_dir, table)), feed.key_field)
    return merge_documents(records, feed.key_field) if fields is None else latest_fields(records, fields)


def conversations_raw(spark: SparkSession, feeds_dir: str, full: bool = False) -> DataFrame:
    """The conversations raw layer; unless `full`, only the fields the call
    fact and the bridge read are merged."""
    return raw_layer(spark, feeds_dir, "call_feed", None if full else model.CONVERSATION_FIELDS)


def call_fact(spark: SparkSession, feeds_dir: str, audit: bool = False) -> DataFrame:
    """The call fact over all of call_feed."""
    return model.build_fact_calls(conversations_raw(spark, feeds_dir), audit=audit)


def call_skill_bridge(spark: SparkSession, feeds_dir: str, audit: bool = False) -> DataFrame:
    """The call-to-skill bridge over all of call_feed."""
    return model.build_fact_call_skills(conversations_raw(spark, feeds_dir), audit=audit)


def call_skill_pairs(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """Every bridge pair (Interaction_Id, Skill_Id) with the call's own fact
    columns, from one per-call aggregation."""
    calls = model.calls_with_skill_ids(conversations_raw(spark, feeds_dir))
    return calls.select("*", F.explode("Skill_Ids").alias("Skill_Id")).drop("Skill_Ids")


_FEED_OF_DIMENSION = {v: k for k, v in model.DIMENSION_OF_FEED.items()}
# Top-level lookup fields each dimension reads.
_DIMENSION_FIELDS = {
    "users": ("id", "name", "email", "division"),
    "queues": ("id", "name", "division"),
    "divisions": ("id", "name"),
    "skills": ("id", "name"),
    "wrapup_codes": ("id", "name"),
}


def dimension(spark: SparkSession, feeds_dir: str, name: str, audit: bool = False) -> DataFrame:
    """One of the five dimensions (`users`, `queues`, `divisions`, `skills`,
    `wrapup_codes`) over all of its feed."""
    spec = model.DIMENSIONS[name]
    raw = raw_layer(spark, feeds_dir, _FEED_OF_DIMENSION[name], _DIMENSION_FIELDS[name])
    dim = model.build_dimension(raw, spec)
    return dim if audit else dim.drop(*model.AUDIT_COLUMNS)
