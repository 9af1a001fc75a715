"""Field-level merge of JSON documents into a keyed raw layer.

Deliveries of one natural key merge in arrival order: a top-level field that
is present replaces the stored one (an explicit JSON null too), an absent
field keeps the stored value, and nested values are replaced whole.

The merge is one linear chain of aggregations, never a per-key loop. Records move and are
sorted as the text that they came as, which takes less room than parsed fields:

1. records are brought together by key, the only shuffle of whole records;
2. they are grouped by key and by the set of fields that they have. Of records with
   the same fields the latest replaces the others whole, so only that one is kept, with
   the marks of all of them. A record type has few such sets, so this leaves little more
   than one row per key;
3. these few rows are parsed, and the latest value of each field is taken. Most keys have
   one row, which is the document;
4. the document is written as compact JSON text with sorted field names.

One task reads all deliveries of a key, but it keeps only the latest per set of fields
and the marks, so a key with very many deliveries takes time rather than memory.

A stored document keeps the arrival that set each of its fields (where that is not its
last delivery), and marks of the deliveries applied to it. So batches may come in any order: an early
delivery that lands late still fills the fields that no later one has, and a
batch applied twice, or a page landed twice, changes nothing.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from callmart.sources.feeds import ARRIVAL_FIELDS, arrival, document_fields

_ARRIVAL = "struct<pull_id:bigint,page_no:int,position:int,page_id:bigint>"
RAW_LAYER_DDL = (
    "raw_key string, payload string, deliveries bigint, first_pull_id bigint, "
    "last_pull_id bigint, "
    f"last_arrival {_ARRIVAL}"
)
RAW_COLUMNS = ("raw_key", "payload", "deliveries", "first_pull_id", "last_pull_id", "last_arrival")
# What a stored layer needs besides, to merge further deliveries.
STATE_COLUMNS = ("field_arrivals", "applied")


def _mark() -> Column:
    return F.xxhash64("page_id", "position")


def delivery_marks(records: DataFrame) -> DataFrame:
    """The key, the mark and the pull of each record."""
    return records.select("raw_key", _mark().alias("mark"), "pull_id")


def new_deliveries(marks: DataFrame, prior: DataFrame) -> DataFrame:
    """Those `delivery_marks` that the stored layer `prior` lacks. Only keys and marks are
    compared. Few deliveries, if any, have been applied before."""
    held = prior.select("raw_key", F.col("applied").alias("_held"))
    again = marks.join(held, "raw_key").where(F.array_contains("_held", F.col("mark"))).select("raw_key", "mark")
    return marks.join(again, ["raw_key", "mark"], "left_anti")


def _latest_per_field_set(records: DataFrame) -> DataFrame:
    """Of the records of a key that have the same fields, the latest one."""
    latest = records.groupBy("raw_key", "names").agg(
        F.max_by("body", arrival()).alias("text"),
        F.max(arrival()).alias("arrival"),
        F.min("pull_id").alias("first_pull"),
        F.collect_set(_mark()).alias("applied"),
    )
    return latest.drop("names").withColumn("field_arrivals", F.lit(None).cast(f"map<string,{_ARRIVAL}>"))


def _dated_values(doc: Column) -> Column:
    """Each field's value with the arrival that set it."""
    return F.transform_values(
        doc["fields"],
        lambda name, value: F.struct(
            F.coalesce(F.try_element_at(doc["field_arrivals"], name), doc["arrival"]).alias("at"), value.alias("value")
        ),
    )


def _combine(docs: DataFrame) -> DataFrame:
    """One document per key from the few partial ones that it has: of each field the
    latest value, and in `field_arrivals` those that the last delivery did not set."""
    per_key = docs.groupBy("raw_key").agg(
        F.collect_list(F.struct("arrival", document_fields(F.col("text")).alias("fields"), "field_arrivals")).alias("docs"),
        F.max("arrival").alias("last_arrival"),
        F.min("first_pull").alias("first_pull_id"),
        F.array_distinct(F.flatten(F.collect_list("applied"))).alias("applied"),
    )

    def later(name, left, right):
        return F.when(left.isNull() | (right["at"] > left["at"]), right).otherwise(left)

    first = F.col("docs")[0]
    merged = F.reduce(
        F.slice("docs", 2, F.size("docs")), _dated_values(first), lambda all_, doc: F.map_zip_with(all_, _dated_values(doc), later)
    )
    older = F.map_filter(F.transform_values(merged, lambda _, v: v["at"]), lambda _, at: at != F.col("last_arrival"))
    alone = F.size("docs") == 1
    return per_key.select(
        "raw_key", "last_arrival", "first_pull_id", "applied",
        F.when(alone, first["fields"]).otherwise(F.transform_values(merged, lambda _, v: v["value"])).alias("fields"),
        F.when(alone, first["field_arrivals"]).otherwise(older).alias("field_arrivals"),
    )


def merge_documents(
    records: DataFrame,
    key_field: str,
    prior: DataFrame | None = None,
    state: bool = False,
    new: DataFrame | None = None,
) -> DataFrame:
    """Merge parsed records into raw-layer rows.

    `records` needs `raw_key`, `body`, its `fields` (map<string, variant>) and the arrival
    columns; only loadable records (whose `key_field` is present and not
    null) should be passed. `prior` is the stored raw layer; when given, only
    keys with deliveries that it lacks are returned, merged with their stored
    documents. `new` are the `new_deliveries` of the records, if the caller has kept them.

    Returns rows with the raw-layer columns (`RAW_COLUMNS`), and with
    `STATE_COLUMNS` if `state` is set or `prior` given.
    """
    state = state or prior is not None
    # All steps below group or join by key, or by key and more, so records move only here.
    names = F.to_json(F.map_keys("fields")).alias("names")
    recs = records.select("raw_key", names, "body", *ARRIVAL_FIELDS).repartition("raw_key")

    if prior is not None:
        new = new_deliveries(delivery_marks(records), prior) if new is None else new
        per_key = new.groupBy("raw_key").agg(F.collect_set("mark").alias("_new"))
        recs = recs.join(per_key, "raw_key").where(F.array_contains("_new", _mark())).drop("_new")

    docs = _latest_per_field_set(recs)
    if prior is not None:
        touched = prior.join(new.select("raw_key"), "raw_key", "left_semi").repartition("raw_key")
        docs = docs.unionByName(touched.select(
            "raw_key",
            F.col("payload").alias("text"),
            F.col("last_arrival").alias("arrival"),
            F.col("first_pull_id").alias("first_pull"),
            "applied",
            "field_arrivals",
        ))
    return _combine(docs).select(
        "raw_key",
        # A variant object keeps its fields sorted.
        F.to_json(F.to_variant_object("fields")).alias("payload"),
        F.size("applied").cast("long").alias("deliveries"),
        "first_pull_id",
        F.col("last_arrival")["pull_id"].alias("last_pull_id"),
        "last_arrival",
        *(STATE_COLUMNS if state else ()),
    )


def latest_field_values(records: DataFrame, fields: Iterable[str], per: Iterable[str] = ()) -> DataFrame:
    """The latest value of a few known top-level fields per key (and per value of the
    columns `per`), with `last_arrival`: NULL for a field that no delivery has, a variant
    otherwise. One grouping, aggregated partially before its only shuffle."""
    fields, per = tuple(fields), tuple(per)
    values = records.select(
        "raw_key", *per, arrival().alias("arrival"), *[F.try_element_at("fields", F.lit(f)).alias(f) for f in fields]
    )
    return values.groupBy("raw_key", *per).agg(
        # An absent field is NULL; a delivered JSON null is a variant, which is not.
        *[F.max_by(f, F.when(F.col(f).isNotNull(), F.col("arrival"))).alias(f) for f in fields],
        F.max("arrival").alias("last_arrival"),
    )


def latest_fields(records: DataFrame, fields: Iterable[str]) -> DataFrame:
    """The latest value of a few known top-level fields per key, for reports that
    keep no raw layer: (raw_key, payload, last_arrival), where `payload` holds those
    fields as `merge_documents` merges them. A field that no delivery has reads as
    JSON null."""
    fields = tuple(fields)
    latest = latest_field_values(records, fields)
    return latest.select("raw_key", F.to_json(F.struct(*fields)).alias("payload"), "last_arrival")


def upsert_raw(prior: DataFrame | None, records: DataFrame, key_field: str) -> DataFrame:
    """The whole raw layer after merging `records` into `prior`: untouched
    keys are kept as stored, touched keys are replaced by their merged row,
    and nothing is ever deleted. An empty batch returns `prior` unchanged."""
    if prior is None:
        return merge_documents(records, key_field, state=True)
    updated = merge_documents(records, key_field, prior)
    return prior.join(updated.select("raw_key"), "raw_key", "left_anti").unionByName(updated)
