"""Landed API response pages: declared schemas, the feed registry and parsing.

Each feed table holds one row per record of one response page, with the
record kept as the JSON text the API returned. Parsing turns the text into a
`map<string, variant>` of its top-level fields once, so that every later step
(quarantine, natural key, field-level merge) reads the same parse.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from callmart.session import use_model_settings

# Columns shared by every landed page row.
_PAGE_COLUMNS = (
    "page_id bigint, pull_id bigint, page_no int, position int, "
    "fetched_at timestamp, body string"
)
LOOKUP_PAGE_SCHEMA = _PAGE_COLUMNS + ", page_count int"
CALL_PAGE_SCHEMA = (
    _PAGE_COLUMNS + ", pull_start string, pull_end string, next_page string"
)

# Arrival order of records: pull, then page within the pull, then position
# within the page. page_id breaks no real tie (it is unique per page) but makes
# the order total even for malformed inputs.
ARRIVAL_FIELDS = ("pull_id", "page_no", "position", "page_id")

# A pull is a run of the two-minute schedule; its ID times this is its Unix time.
PULL_SECONDS = 120

STATUS_OK = "ok"
STATUS_MALFORMED = "malformed"
STATUS_MISSING_KEY = "missing_key"
STATUS_NULL_KEY = "null_key"


@dataclass(frozen=True)
class Feed:
    """One landed feed and the raw layer it is merged into."""

    table: str
    entity: str
    key_field: str
    raw_table: str
    page_schema: str


FEEDS: dict[str, Feed] = {
    "call_feed": Feed("call_feed", "conversations", "conversationId", "conversations_raw", CALL_PAGE_SCHEMA),
    "user_feed": Feed("user_feed", "users", "id", "users_raw", LOOKUP_PAGE_SCHEMA),
    "queue_feed": Feed("queue_feed", "queues", "id", "queues_raw", LOOKUP_PAGE_SCHEMA),
    "division_feed": Feed("division_feed", "divisions", "id", "divisions_raw", LOOKUP_PAGE_SCHEMA),
    "skill_feed": Feed("skill_feed", "skills", "id", "skills_raw", LOOKUP_PAGE_SCHEMA),
    "wrapup_feed": Feed("wrapup_feed", "wrapup_codes", "id", "wrapup_codes_raw", LOOKUP_PAGE_SCHEMA),
}


def feed_path(base_dir: str, table: str) -> str:
    return f"{base_dir.rstrip('/')}/{table}.parquet"


def read_feed(spark: SparkSession, base_dir: str, table: str) -> DataFrame:
    """Read one landed feed with its declared page schema.

    A declared schema keeps an empty or partial landing from changing the
    types, and lets Parquet prune every column a plan does not use.
    """
    use_model_settings(spark)
    feed = FEEDS[table]
    return spark.read.schema(feed.page_schema).parquet(feed_path(base_dir, table))


def spread(rows: DataFrame) -> DataFrame:
    """Spread rows over the cluster when the scan yields fewer partitions
    than there are cores (a landing of few, unsplittable files). A landing
    of many files is left as scanned, with no extra shuffle."""
    spark = rows.sparkSession
    cores = spark.sparkContext.defaultParallelism
    if rows.rdd.getNumPartitions() < cores:
        return rows.repartition(cores)
    return rows


def arrival() -> Column:
    """Struct ordering records by arrival; greater is later."""
    return F.struct(*[F.col(c) for c in ARRIVAL_FIELDS])


def pull_instant(pull_id: str) -> Column:
    """The time of a pull."""
    return F.timestamp_seconds(F.col(pull_id) * PULL_SECONDS)


def document_fields(text: Column) -> Column:
    """Top-level fields of a JSON object as `map<string, variant>`; NULL when
    the text is not valid JSON, not an object, or has more after the object."""

    def only_value(parsed: Column) -> Column:
        # Text after the first value is not an error to the JSON parser, so the
        # value is read as the first of a list whose end must follow at once.
        ends = (F.try_variant_get(parsed, "$[1]", "string") == "0") & F.try_variant_get(parsed, "$[2]", "variant").isNull()
        return F.when(ends, F.try_variant_get(parsed, "$[0]", "map<string,variant>"))

    parsed = F.try_parse_json(F.concat(F.lit("["), text, F.lit(",0]")))
    return F.transform(F.array(parsed), only_value)[0]


def key_text(value: Column) -> Column:
    """A JSON value as compact JSON text with non-ASCII left unescaped: a
    string keeps its quotes, so `"a"` and `["a"]` are different keys."""
    return F.to_json(value)


def parse_records(feed_rows: DataFrame, key_field: str) -> DataFrame:
    """Parse landed rows into records with a natural key and a load status.

    Adds `fields` (the top-level fields), `raw_key` (compact JSON text of the
    key, NULL unless the record loads) and `status`: `ok`, `malformed` (not a
    JSON object), `missing_key` (key field absent) or `null_key` (JSON null).
    An empty-string key loads.
    """
    # The parse sits in a generator over a one-element array: Catalyst does
    # not inline generator output into later predicates and projections, so
    # each body is parsed exactly once.
    others = [c for c in feed_rows.columns]
    with_fields = feed_rows.select(
        *others, F.explode(F.array(document_fields(F.col("body")))).alias("fields")
    )
    key = F.try_element_at(F.col("fields"), F.lit(key_field))
    status = (
        F.when(F.col("fields").isNull(), F.lit(STATUS_MALFORMED))
        .when(key.isNull(), F.lit(STATUS_MISSING_KEY))
        .when(F.is_variant_null(key), F.lit(STATUS_NULL_KEY))
        .otherwise(F.lit(STATUS_OK))
    )
    return with_fields.withColumn("status", status).withColumn(
        "raw_key", F.when(F.col("status") == STATUS_OK, key_text(key))
    )


def loadable_records(feed_rows: DataFrame, key_field: str) -> DataFrame:
    """Records that can be merged into a raw layer (status `ok`)."""
    return parse_records(feed_rows, key_field).where(F.col("status") == STATUS_OK)


def quarantine(spark: SparkSession, base_dir: str, tables: tuple[str, ...] = tuple(FEEDS)) -> DataFrame:
    """Records of the given feeds that cannot load, one row per distinct
    (feed, page_id, position): bodies that are not JSON objects and records
    whose natural key is absent or JSON null."""
    parts = []
    for table in tables:
        feed = FEEDS[table]
        rows = read_feed(spark, base_dir, table).select(*ARRIVAL_FIELDS, "body")
        bad = parse_records(rows, feed.key_field).where(F.col("status") != STATUS_OK)
        parts.append(
            bad.select(
                F.lit(table).alias("feed"),
                "page_id",
                "position",
                "pull_id",
                F.col("status").alias("reason"),
                "body",
            )
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    # Repeated pages carry identical rows, so any survivor is the same row.
    return out.dropDuplicates(["feed", "page_id", "position"])


def quarantine_counts(quarantined: DataFrame) -> DataFrame:
    """Count of quarantined records per feed and reason."""
    return quarantined.groupBy("feed", "reason").agg(F.count(F.lit(1)).alias("records"))
