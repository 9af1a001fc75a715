"""Profile of the landed payloads: every field that occurs, its types and its time of use.

Payloads are walked as variants, whatever their shape and depth, so fields that no
declared schema knows are found too.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from callmart.sources.feeds import FEEDS, document_fields, read_feed, spread

_VALUES = "array<struct<path:string,json_type:string,value:variant>>"
# A JSON string, as a pattern that never goes back.
_STRING = r'"[^"\\]*+(?:\\.[^"\\]*+)*+"'


def json_type(value: Column) -> Column:
    """The JSON type of a variant: string, number, boolean, null, object or array."""
    # JSON text tells its type by its first character; a number may start with several.
    known = {'"': "string", "{": "object", "[": "array", "t": "boolean", "f": "boolean", "n": "null"}
    types = F.create_map(*[F.lit(x) for pair in known.items() for x in pair])
    return F.coalesce(F.try_element_at(types, F.left(F.to_json(value), F.lit(1))), F.lit("number"))


def entry(path: Column, value: Column) -> Column:
    return F.struct(path.alias("path"), json_type(value).alias("json_type"), value.alias("value"))


def inside(parent: Column) -> Column:
    """The values directly inside an object or array; none inside others."""
    path, kind, value = parent["path"], parent["json_type"], parent["value"]
    fields = F.map_entries(F.try_variant_get(value, "$", "map<string,variant>"))
    elements = F.try_variant_get(value, "$", "array<variant>")
    return (
        F.when(kind == "object", F.transform(fields, lambda f: entry(F.concat(path, F.lit("."), f["key"]), f["value"])).cast(_VALUES))
        .when(kind == "array", F.transform(elements, lambda e: entry(F.concat(path, F.lit("[]")), e)).cast(_VALUES))
        .otherwise(F.array().cast(_VALUES))
    )


def payload_shape(text: Column) -> Column:
    """All paths inside a JSON object with their types, as `path:type`, each once and in
    order; NULL for other text.

    The walk goes down one level at a time. Text cannot be nested deeper than it has
    opening brackets, which bounds the number of steps.
    """
    brackets = F.length(text) - F.length(F.translate(text, "{[", ""))

    def down(state: Column, _: Column) -> Column:
        here = F.transform(state["values"], lambda e: F.concat_ws(":", e["path"], e["json_type"]))
        return F.struct(
            F.concat(state["found"], here).cast("array<string>").alias("found"),
            F.flatten(F.transform(state["values"], inside)).cast(_VALUES).alias("values"),
        )

    def walk(fields: Column) -> Column:
        top = F.transform(F.map_entries(fields), lambda f: entry(f["key"], f["value"])).cast(_VALUES)
        start = F.struct(F.array().cast("array<string>").alias("found"), top.alias("values"))
        found = F.aggregate(F.sequence(F.lit(1), brackets), start, down, lambda state: state["found"])
        return F.when(fields.isNotNull(), F.sort_array(F.array_distinct(found)))

    # The function binds the parsed fields, so that each text is parsed once.
    return F.transform(F.array(document_fields(text)), walk)[0]


def outline(text: Column | str) -> Column:
    """Valid JSON text with every string value emptied and every number made 0. Its fields
    and their types are those of the text."""
    without_strings = F.regexp_replace(text, rf'\G((?:[^"]|{_STRING}\s*+:)*+){_STRING}', '$1""')
    return F.regexp_replace(without_strings, rf'\G((?:[^"0-9-]|{_STRING})*+)[0-9-][0-9.eE+-]*+', "$10")


def feed_profile(rows: DataFrame) -> DataFrame:
    """`path`, `json_type`, `records`, `first_pull_id` and `last_pull_id` of one feed's rows."""
    valid = rows.where(document_fields(F.col("body")).isNotNull())
    # Pages may have landed twice. Most records then have one of a few outlines, and only
    # these are walked.
    outlines = valid.select("page_id", "position", "pull_id", outline(F.col("body")).alias("outline")).distinct()
    outlines = outlines.groupBy("outline").agg(
        F.count("*").alias("records"), F.min("pull_id").alias("first_pull_id"), F.max("pull_id").alias("last_pull_id")
    )
    # Catalyst does not repeat what a generator puts out, so each outline is walked once.
    shapes = outlines.select("*", F.explode(F.array(payload_shape(F.col("outline")))).alias("shape"))
    value = F.explode("shape").alias("value")
    path, kind = F.regexp_extract("value", "(?s)^(.*):", 1), F.substring_index("value", ":", -1)
    return shapes.drop("outline").select("*", value).groupBy(path.alias("path"), kind.alias("json_type")).agg(
        F.sum("records").alias("records"), F.min("first_pull_id").alias("first_pull_id"), F.max("last_pull_id").alias("last_pull_id")
    )


def payload_field_profile(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """Every path and JSON type that the payloads of the six feeds hold, with the number of
    records that have it and the first and last pull that brought one. A field that the
    source adds, drops or sends in another type shows in those pulls."""
    parts = [
        feed_profile(spread(read_feed(spark, feeds_dir, table))).select(F.lit(table).alias("feed"), "*") for table in FEEDS
    ]
    return reduce(DataFrame.unionByName, parts)
