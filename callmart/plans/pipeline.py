"""The batch pipeline: landed feeds -> raw layers -> curated star schema.

`apply_batch` is the one step every entry point shares (full load,
incremental upsert, pull-by-pull replay, streaming micro-batch):

1. each feed's loadable records are merged into its raw layer (field-level,
   arrival-ordered, idempotent), and records that cannot load are added to
   the quarantine table;
2. every raw row records the version that last changed it. Each curated table
   takes up all raw rows changed since its own last version, so a run also
   finishes what an interrupted one or a raw-only load has left. Call fact rows
   and bridge sets are upserted by Interaction_Id, dimension rows by cleaned ID.
   Nothing is deleted, so entities removed upstream stay.

Conversations, their call fact and their skills are stored by the day of their first
delivery. A batch reads the keys of the stored tables to find the days that it touches,
and reads and writes whole rows of those days only.

Every table write is a new committed version in a `TableStore`; a write for
a version that already exists is skipped, so redoing a batch after a failure
between two writes is harmless, and readers never see a half-written table.
"""

from __future__ import annotations

import datetime as _dt
import threading
from collections.abc import Callable, Collection, Mapping
from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from callmart.functions.columns import clean_id
from callmart.operators.keyed import upsert_rows
from callmart.operators.merge import delivery_marks, merge_documents, new_deliveries
from callmart.plans import model
from callmart.sources.feeds import FEEDS, STATUS_OK, parse_records, pull_instant, quarantine_counts, read_feed, spread
from callmart.sources.store import TableStore, stored_part

RAW_TABLES = tuple(f.raw_table for f in FEEDS.values())
DIMENSION_TABLES = {
    "users": "dim_users",
    "queues": "dim_queue",
    "divisions": "dim_division",
    "skills": "dim_skills",
    "wrapup_codes": "dim_qualification",
}
CALL_TABLES = ("fact_calls", "fact_call_skills")
CURATED_TABLES = (*DIMENSION_TABLES.values(), *CALL_TABLES)
QUARANTINE_TABLE = "feed_quarantine"
QUARANTINE_COUNTS_TABLE = "feed_quarantine_counts"
QUALITY_TABLE = "data_quality"


def key_value_text(raw_key: Column) -> Column:
    """The natural key's value as text, recovered from its JSON key text: a
    string loses its quotes and escapes, anything else stays JSON text. This
    equals the key field read from the document, without parsing it."""
    return F.get_json_object(F.concat(F.lit('{"k":'), raw_key, F.lit("}")), "$.k")


class _Writes:
    """Counts table writes of one batch; `fail_after` simulates a crash
    after that many writes (used to test recovery)."""

    def __init__(self, fail_after: int | None):
        self.fail_after = fail_after
        self.done = 0
        self._lock = threading.Lock()

    def __call__(self, store: TableStore, table: str, df: DataFrame, version: int, **parts) -> None:
        with self._lock:
            if self.fail_after is not None and self.done >= self.fail_after:
                raise InterruptedBatch(f"stopped before writing {table} v{version}")
        if store.write(table, df, version, **parts):
            with self._lock:
                self.done += 1


class InterruptedBatch(RuntimeError):
    """Raised when a batch is deliberately stopped between two table writes."""


def _quarantine_rows(table: str, parsed: DataFrame) -> DataFrame:
    return parsed.where(F.col("status") != STATUS_OK).select(
        F.lit(table).alias("feed"), "page_id", "position", "pull_id", F.col("status").alias("reason"), "body"
    )


def apply_batch(
    spark: SparkSession,
    store: TableStore,
    batch: Mapping[str, DataFrame],
    version: int,
    loaded_at: _dt.datetime | None = None,
    fail_after_writes: int | None = None,
    curated: Collection[str] = CURATED_TABLES,
) -> dict[str, bool]:
    """Merge one batch of landed feed rows into the raw layers and upsert the
    curated rows it touches, writing every changed table as `version`.

    `batch` maps feed table names to their landed rows (any subset of the
    six feeds). `curated` names the curated tables to bring up to date, besides
    the raw layers and the quarantine. `fail_after_writes` stops the batch after that many new
    table writes (to exercise recovery). Returns, per feed, whether the
    batch touched any key.
    """
    loaded_at = loaded_at or _dt.datetime.now(_dt.timezone.utc)
    write = _Writes(fail_after_writes)
    cached: list[DataFrame] = []

    # Parsed twice, for the merge and for the quarantine: the records take far more room
    # once parsed than as landed, so a large batch must not be kept that way.
    parsed = {t: parse_records(rows, FEEDS[t].key_field) for t, rows in batch.items()}

    def kept(rows: DataFrame) -> DataFrame:
        cached.append(rows.persist(StorageLevel.MEMORY_AND_DISK))
        return rows

    def load_raw(table: str) -> str | None:
        feed = FEEDS[table]
        loadable = parsed[table].where(F.col("status") == STATUS_OK)
        by_day = table == "call_feed"
        prior = store.read(feed.raw_table, before=version)
        if prior is None:
            updated = merge_documents(loadable, feed.key_field, state=True).withColumn("changed", F.lit(version))
            if by_day:
                write(store, feed.raw_table, updated.withColumn("part", _first_day()), version, part="part")
            else:
                write(store, feed.raw_table, updated, version)
            return table
        # Keys alone are small; every look at them would parse the batch again.
        marks = kept(delivery_marks(loadable))
        if by_day:
            prior = _holding(store, feed.raw_table, version, marks.select("raw_key"))
        new = kept(new_deliveries(marks, prior))
        # Counted, not only looked into, so that Spark knows how small they are.
        if not new.count():
            return None
        keys = new.select("raw_key")
        updated = merge_documents(loadable, feed.key_field, prior, new=new).withColumn("changed", F.lit(version))
        if by_day:
            firsts = prior.join(keys, "raw_key", "left_semi").select("raw_key", "first_pull_id")
            firsts = firsts.union(new.select("raw_key", "pull_id")).groupBy("raw_key").agg(F.min("first_pull_id").alias("first_pull_id"))
            days = {r.part for r in firsts.select(_first_day().alias("part")).distinct().collect()}
            _replace(store, feed.raw_table, updated.withColumn("part", _first_day()), keys, days, version, write)
        else:
            write(store, feed.raw_table, prior.join(keys, "raw_key", "left_anti").unionByName(updated), version)
        return table

    # 1. raw layers, the feeds side by side as concurrent Spark jobs
    try:
        touched = _run_all({t: (lambda t=t: load_raw(t)) for t in batch})
        _write_quarantine(store, parsed, version, write)

        # 2. curated rows of changed documents, each table its own job
        steps = {
            t: (lambda t=t: _upsert_dimension(store, t, version, loaded_at, write))
            for t in batch
            if t != "call_feed" and DIMENSION_TABLES[model.DIMENSION_OF_FEED[t]] in curated
        }
        call_tables = [t for t in CALL_TABLES if t in curated]
        if "call_feed" in batch and call_tables:
            steps["call_feed"] = lambda: _upsert_calls(store, call_tables, version, loaded_at, write)
        _run_all(steps)
    finally:
        for df in cached:
            df.unpersist()
    return {t: touched[t] is not None for t in batch}


def _first_day() -> Column:
    """The part of a conversation in the raw layer, the call fact and the bridge: the day of
    its first delivery. Updates follow soon, so a batch touches the parts of a few days."""
    return F.date_format(pull_instant("first_pull_id"), "yyyy-MM-dd")


def _dated(rows: DataFrame) -> DataFrame:
    return rows.withColumn("part", _first_day()).drop("first_pull_id")


def _parts_of(stored: DataFrame, keys: DataFrame, at: Column | None = None) -> set[str]:
    """The parts of a stored table that hold any of the `keys` (one column). Only key
    columns are read; days are few."""
    (name,) = keys.columns
    held = stored.select((F.col(name) if at is None else at).alias(name), stored_part().alias("part"))
    return {r.part for r in held.join(keys, name, "left_semi").select("part").distinct().collect()}


def _holding(store: TableStore, table: str, version: int, keys: DataFrame) -> DataFrame:
    """Those parts of a stored table, as before `version`, that hold any of the `keys`."""
    return store.read(table, before=version, parts=_parts_of(store.read(table, before=version), keys))


def _replace(store: TableStore, table: str, rows: DataFrame, keys: DataFrame, parts: set[str], version: int, write) -> None:
    """Store `rows` (with their `part`, one of `parts`) in place of all rows of the `keys`
    (one column). Only these parts and those that had such rows are written."""
    stored = store.read(table, before=version)
    if stored is None:
        write(store, table, rows, version, part="part")
        return
    touched = _parts_of(stored, keys) | parts
    kept = store.read(table, before=version, parts=touched).select("*", stored_part().alias("part"))
    kept = kept.join(keys, keys.columns, "left_anti")
    # Every task adds a file to each part, so few tasks write the rows of a few days.
    merged = kept.unionByName(rows).coalesce(2 * store.spark.sparkContext.defaultParallelism)
    write(store, table, merged, version, part="part", replaced=touched)


def _shared_ids(raw: DataFrame) -> DataFrame | None:
    """The Interaction_Ids that several raw documents may have, kept in memory; None if there
    are none. Two keys read as the same text only if one of them is not a JSON string."""
    other = raw.where(~F.col("raw_key").startswith('"'))
    ids = other.select(key_value_text(F.col("raw_key")).alias("Interaction_Id")).distinct().persist(StorageLevel.MEMORY_AND_DISK)
    if ids.count():
        return ids
    ids.unpersist()
    return None


def _build_calls(table: str, raw: DataFrame, shared: DataFrame | None, loaded_at, changed: Column | None = None) -> DataFrame:
    """Rows of the call fact or the bridge, with their `part`, from the raw documents that
    have `changed` (all by default) and those that share a call with others. Only the
    latter are brought together."""
    build = {"fact_calls": model.build_fact_calls, "fact_call_skills": model.build_fact_call_skills}[table]
    alone, together = raw, None
    if shared is not None:
        named = raw.withColumn("Interaction_Id", key_value_text(F.col("raw_key")))
        alone, together = (named.join(shared, "Interaction_Id", how).drop("Interaction_Id") for how in ("left_anti", "left_semi"))
    alone = alone if changed is None else alone.where(changed)
    rows = build(alone, loaded_at, keep=("first_pull_id",), alone=True)
    return _dated(rows if together is None else rows.unionByName(build(together, loaded_at, keep=("first_pull_id",))))


def _changed_since(store: TableStore, raw_table: str, tables: tuple[str, ...], version: int) -> tuple[DataFrame | None, Column | None]:
    """The raw layer, and the condition for those of its rows that one of the curated
    `tables` has not taken up; None when there are none. A table not stored yet is due,
    even if empty."""
    raw = store.read(raw_table, before=version + 1)
    if raw is None:
        return None, None
    since = min(store.latest_version(t, before=version) or 0 for t in tables)
    changed = F.col("changed") > since
    return raw, None if since and raw.where(changed).isEmpty() else changed


def _run_all(steps: Mapping[str, Callable[[], object]]) -> dict[str, object]:
    """Run independent steps as concurrent Spark jobs; Spark shares the
    executors between them. The first failure is raised after all steps end."""
    if not steps:
        return {}
    with ThreadPoolExecutor(max_workers=len(steps)) as pool:
        futures = {name: pool.submit(fn) for name, fn in steps.items()}
    return {name: f.result() for name, f in futures.items()}


def _write_quarantine(store: TableStore, parsed: Mapping[str, DataFrame], version: int, write) -> None:
    """Add the records that cannot load to the quarantine table, and count all of
    it per feed and reason in a table beside it."""
    parts = [_quarantine_rows(table, rows) for table, rows in parsed.items()]
    if not parts:
        return
    key = ["feed", "page_id", "position"]
    bad = reduce(DataFrame.unionByName, parts).dropDuplicates(key)
    prior = store.read(QUARANTINE_TABLE, before=version)
    if prior is not None:
        bad = bad.join(prior.select(*key), key, "left_anti")
    if prior is None or not bad.isEmpty():
        write(store, QUARANTINE_TABLE, bad if prior is None else prior.unionByName(bad), version)
    counted = store.latest_version(QUARANTINE_COUNTS_TABLE, before=version + 1) or 0
    if counted < store.latest_version(QUARANTINE_TABLE, before=version + 1):
        stored = store.read(QUARANTINE_TABLE, before=version + 1)
        write(store, QUARANTINE_COUNTS_TABLE, quarantine_counts(stored), version)


def _upsert_calls(store, tables, version, loaded_at, write) -> None:
    """Bring the call fact, the call-skill bridge or both (`tables`) up to date."""
    raw, changed = _changed_since(store, "conversations_raw", tables, version)
    if changed is None:
        return
    ids = raw.where(changed).select(key_value_text(F.col("raw_key")).alias("Interaction_Id")).distinct()
    if all(store.latest_version(t, before=version) is None for t in tables):
        held, days = raw, None
    else:
        ids.persist(StorageLevel.MEMORY_AND_DISK).count()
        # These days have every raw document of a touched call, including other documents
        # whose key reads as the same Interaction_Id. Only raw keys are scanned to find them.
        days = _parts_of(raw, ids, key_value_text(F.col("raw_key")))
        held = store.read("conversations_raw", before=version + 1, parts=days)
    kept = shared = _shared_ids(held)
    try:
        if days is not None and shared is not None:
            # Of the shared calls, only those that are touched.
            shared = shared.join(ids, "Interaction_Id", "left_semi")
        for table in tables:
            _replace(store, table, _build_calls(table, held, shared, loaded_at, changed), ids, days or set(), version, write)
    finally:
        ids.unpersist()
        if kept is not None:
            kept.unpersist()


def _upsert_dimension(store, table, version, loaded_at, write) -> None:
    spec = model.DIMENSIONS[model.DIMENSION_OF_FEED[table]]
    name = DIMENSION_TABLES[spec.name]
    raw, changed = _changed_since(store, spec.raw_table, (name,), version)
    if changed is None:
        return
    prior = store.read(name, before=version)
    if prior is None:
        affected = raw
    else:
        ids = raw.where(changed).select(clean_id(key_value_text(F.col("raw_key"))).alias("_id")).distinct()
        affected = raw.join(ids, clean_id(key_value_text(raw["raw_key"])) == ids["_id"], "left_semi")
    rows = model.build_dimension(affected, spec, loaded_at)
    write(store, name, upsert_rows(prior, rows, [spec.id_col]), version)


def refresh_dimension(store: TableStore, table: str, version: int, loaded_at: _dt.datetime | None = None) -> None:
    """Bring the dimension of one lookup feed up to date with its stored raw layer."""
    _upsert_dimension(store, table, version, loaded_at or _dt.datetime.now(_dt.timezone.utc), _Writes(None))


def read_feeds(spark: SparkSession, feeds_dir: str, tables=tuple(FEEDS), where: Column | None = None) -> dict[str, DataFrame]:
    """Landed rows of the given feeds, optionally filtered (for example on
    pull_id, which Parquet prunes by row-group statistics)."""
    out = {}
    for t in tables:
        rows = read_feed(spark, feeds_dir, t)
        out[t] = spread(rows if where is None else rows.where(where))
    return out


def curated_table(store: TableStore, name: str, audit: bool = False) -> DataFrame:
    df = store.read(name)
    if df is None:
        raise LookupError(f"table {name} has no committed version in {store.root}")
    return df if audit else df.drop(*model.AUDIT_COLUMNS)


def write_quality_report(spark: SparkSession, store: TableStore, feeds_dir: str, version: int) -> None:
    """The data-quality counts, written beside the curated tables and computed from
    them (the landed rows are only counted), unless those stored are still current."""
    from callmart.plans.reports import quality_counts

    counted = (*CALL_TABLES, QUARANTINE_TABLE)
    if (store.latest_version(QUALITY_TABLE) or 0) >= max(store.latest_version(t) or 0 for t in counted):
        return
    landed = read_feed(spark, feeds_dir, "call_feed").select("page_id", "position")
    store.write(QUALITY_TABLE, quality_counts(landed, *(curated_table(store, t) for t in (QUARANTINE_TABLE, *CALL_TABLES))), version)


def etl_end_to_end(
    spark: SparkSession, feeds_dir: str, out_dir: str, loaded_at: _dt.datetime | None = None
) -> DataFrame:
    """Run the whole batch over all landed feeds: six raw loads, then the
    five dimensions, the call fact and the call-skill bridge, written under
    `out_dir`. A rerun over the same feeds leaves every table as it was, or
    finishes what an interrupted run has left. Returns the curated call fact."""
    store = TableStore(spark, out_dir)
    version = store.next_version()
    apply_batch(spark, store, read_feeds(spark, feeds_dir), version, loaded_at)
    write_quality_report(spark, store, feeds_dir, version)
    return curated_table(store, "fact_calls")


def rebuild_curated(
    spark: SparkSession, store: TableStore, loaded_at: _dt.datetime | None = None
) -> int:
    """Rebuild all seven curated tables from the raw layers alone and write
    them as a new version (an overwrite; earlier versions stay readable).
    Returns the version written."""
    version = store.next_version()
    loaded_at = loaded_at or _dt.datetime.now(_dt.timezone.utc)
    conv = store.read("conversations_raw")
    if conv is not None:
        shared = _shared_ids(conv)
        for table in CALL_TABLES:
            store.write(table, _build_calls(table, conv, shared, loaded_at), version, part="part")
        if shared is not None:
            shared.unpersist()
    for name, spec in model.DIMENSIONS.items():
        raw = store.read(spec.raw_table)
        if raw is not None:
            store.write(DIMENSION_TABLES[name], model.build_dimension(raw, spec, loaded_at), version)
    return version


def replay_pulls(
    spark: SparkSession,
    feeds_dir: str,
    out_dir: str,
    pulls_per_step: int = 1,
    loaded_at: _dt.datetime | None = None,
    on_step: Callable[[int, int, int], None] | None = None,
) -> DataFrame:
    """Apply the landed feeds pull by pull, in increasing pull_id, as the
    scheduled two-minute runs would, until the last pull; a pull that has
    rows is never skipped, however late its records are.

    Each step applies `pulls_per_step` consecutive pulls that have rows. The
    merge is arrival-ordered within a step, so any step size gives the same
    tables as single-pull steps; larger steps only cut the number of jobs.
    Pull ids are one per two minutes of schedule, not per record, so the
    list of steps is small. Returns the curated call fact.
    """
    store = TableStore(spark, out_dir)
    feeds = read_feeds(spark, feeds_dir)
    pulls = None
    for rows in feeds.values():
        ids = rows.select("pull_id").distinct()
        pulls = ids if pulls is None else pulls.union(ids)
    ordered = sorted(r.pull_id for r in pulls.distinct().collect())
    version = store.next_version()
    for step, start in enumerate(range(0, len(ordered), pulls_per_step)):
        lo = ordered[start]
        hi = ordered[min(start + pulls_per_step, len(ordered)) - 1]
        window = (F.col("pull_id") >= lo) & (F.col("pull_id") <= hi)
        apply_batch(spark, store, {t: rows.where(window) for t, rows in feeds.items()}, version, loaded_at)
        if on_step is not None:
            on_step(step, lo, hi)
        version += 1
    return curated_table(store, "fact_calls")


def load_raw_feed(spark: SparkSession, feeds_dir: str, table: str, out_dir: str) -> DataFrame:
    """Upsert every record of one feed into its raw layer under `out_dir`,
    quarantining and counting records that cannot load. Returns the raw
    layer as stored."""
    store = TableStore(spark, out_dir)
    apply_batch(spark, store, read_feeds(spark, feeds_dir, (table,)), store.next_version(), curated=())
    return store.read(FEEDS[table].raw_table)


def build_curated(spark: SparkSession, feeds_dir: str, name: str, out_dir: str) -> DataFrame:
    """Upsert one feed into its raw layer and the curated table `name` from it, both
    under `out_dir`. Returns the curated table as stored, with its audit columns."""
    feed_of = {DIMENSION_TABLES[dim]: feed for feed, dim in model.DIMENSION_OF_FEED.items()}
    store = TableStore(spark, out_dir)
    feeds = read_feeds(spark, feeds_dir, (feed_of.get(name, "call_feed"),))
    apply_batch(spark, store, feeds, store.next_version(), curated=(name,))
    return curated_table(store, name, audit=True)


def quarantine_feeds(spark: SparkSession, feeds_dir: str, out_dir: str) -> TableStore:
    """Store the records of all feeds that cannot load, and their counts per feed
    and reason, without loading the others."""
    store = TableStore(spark, out_dir)
    parsed = {t: parse_records(rows, FEEDS[t].key_field) for t, rows in read_feeds(spark, feeds_dir).items()}
    _write_quarantine(store, parsed, store.next_version(), _Writes(None))
    return store


def report_quality(spark: SparkSession, feeds_dir: str, out_dir: str) -> DataFrame:
    """Bring the call fact and the bridge up to date, and the data-quality counts
    stored beside them. Returns the counts as stored."""
    store = TableStore(spark, out_dir)
    version = store.next_version()
    apply_batch(spark, store, read_feeds(spark, feeds_dir, ("call_feed",)), version, curated=CALL_TABLES)
    write_quality_report(spark, store, feeds_dir, version)
    return store.read(QUALITY_TABLE)


def backfill(spark: SparkSession, feeds_dir: str, out_dir: str, first_pull: int, last_pull: int) -> DataFrame:
    """Load only the pulls `first_pull` to `last_pull`, which earlier runs have missed,
    into tables that may hold later ones, and report what changed in each curated
    table. Repeating a window changes nothing."""
    store = TableStore(spark, out_dir)
    version = store.next_version()
    window = F.col("pull_id").between(first_pull, last_pull)
    apply_batch(spark, store, read_feeds(spark, feeds_dir, where=window), version)
    return changes_since(store, version)


def changes_since(store: TableStore, version: int) -> DataFrame:
    """Per curated table: rows before `version` and now, and how many were inserted,
    removed or changed (audit columns aside), matched by key."""
    keys = {t: [model.DIMENSIONS[d].id_col] for d, t in DIMENSION_TABLES.items()}
    keys |= {"fact_calls": ["Interaction_Id"], "fact_call_skills": ["Interaction_Id", "Skill_Id"]}
    reports = []
    for table, key in keys.items():
        now = curated_table(store, table)
        stored = store.read(table, before=version)
        before = now.limit(0) if stored is None else stored.drop(*model.AUDIT_COLUMNS)
        row = F.struct(*now.columns)
        sides = before.select(*key, row.alias("old"), F.lit(None).cast(now.select(row).schema[0].dataType).alias("new"))
        sides = sides.union(now.select(*key, F.lit(None).alias("old"), row.alias("new")))
        # One grouping matches both sides; NULL keys match each other there.
        rows = sides.groupBy(*key).agg(F.max("old").alias("old"), F.max("new").alias("new"))
        had, has = F.col("old").isNotNull(), F.col("new").isNotNull()
        reports.append(rows.agg(
            F.lit(table).alias("table_name"),
            F.count_if(had).alias("rows_before"),
            F.count_if(has).alias("rows_after"),
            F.count_if(~had).alias("inserted"),
            F.count_if(~has).alias("removed"),
            F.count_if(had & has & (F.col("old") != F.col("new"))).alias("changed"),
        ))
    return reduce(DataFrame.unionByName, reports)
