"""Erase personal data of agents who have left from the stored layers.

Their calls, and the IDs that these refer to, stay, so every measure keeps counting them.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from callmart.functions.columns import clean_id
from callmart.plans import pipeline
from callmart.sources.feeds import document_fields, quarantine_counts
from callmart.sources.store import TableStore

PERSONAL_FIELDS = ("name", "email")
USER_TABLES = ("users_raw", "dim_users", pipeline.QUARANTINE_TABLE)


def agent_id() -> Column:
    """The cleaned ID of a raw user document."""
    return clean_id(pipeline.key_value_text(F.col("raw_key")))


def departures(raw: DataFrame, latest_pull: int) -> DataFrame:
    """`User_Id` and `has_left` of every stored agent: 1 if the pull `latest_pull`, a
    snapshot of all agents, has not delivered them."""
    last = raw.where(agent_id().isNotNull()).groupBy(agent_id().alias("User_Id")).agg(F.max("last_pull_id").alias("last"))
    return last.select("User_Id", (F.col("last") < latest_pull).cast("int").alias("has_left"))


def without_personal_fields(raw: DataFrame) -> DataFrame:
    """Raw user documents without names and addresses; their state forgets when those came."""
    public = lambda name, _: ~name.isin(*PERSONAL_FIELDS)
    return raw.withColumns({
        "payload": F.to_json(F.map_filter(document_fields(F.col("payload")), public)),
        "field_arrivals": F.map_filter("field_arrivals", public),
    })


def erase_departed(store: TableStore, latest_pull: int, loaded_at: _dt.datetime | None = None) -> list[str]:
    """Remove names and addresses of agents who have left from the users raw layer and the
    users dimension, and the text of user records that could not load, of which nobody can
    tell whose they are.

    A later delivery of an agent brings its values back. A second run changes nothing.
    Earlier versions of the tables go as well if this run has written them. Returns the
    folders of those that other runs have written: they still hold the values, and only
    their owner may delete them.
    """
    raw = store.read("users_raw")
    if raw is None:
        return []
    version = store.next_version()
    left = departures(raw, latest_pull).where("has_left = 1")
    personal = F.size(F.map_filter(document_fields(F.col("payload")), lambda name, _: name.isin(*PERSONAL_FIELDS))) > 0
    due = raw.join(left.select("User_Id"), agent_id() == F.col("User_Id"), "left_semi").where(personal)
    if not due.isEmpty():
        erased = without_personal_fields(due).withColumn("changed", F.lit(version))
        others = raw.join(due.select("raw_key"), "raw_key", "left_anti")
        store.write("users_raw", others.unionByName(erased), version)
        pipeline.refresh_dimension(store, "user_feed", version, loaded_at)
    refused = store.read(pipeline.QUARANTINE_TABLE)
    unread = (F.col("feed") == "user_feed") & F.col("body").isNotNull()
    if refused is not None and not refused.where(unread).isEmpty():
        body = F.when(F.col("feed") != "user_feed", F.col("body"))
        store.write(pipeline.QUARANTINE_TABLE, refused.withColumn("body", body), version)
        store.write(pipeline.QUARANTINE_COUNTS_TABLE, quarantine_counts(refused), version)
    return [path for table in USER_TABLES for path in store.drop_earlier(table)]


def agents_after_erasure(store: TableStore, latest_pull: int) -> DataFrame:
    """The stored users dimension, with `has_left`."""
    flags = departures(store.read("users_raw"), latest_pull)
    users = pipeline.curated_table(store, "dim_users")
    return users.join(flags, "User_Id").select("User_Id", "User_Name", "User_Email", "Division_Id", "has_left")
