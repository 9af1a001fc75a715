"""Table-writing jobs as functions of `(spark, feeds_dir)`.

Each job writes its tables under `out_dir`, by default a new folder under
the session's shared `spark.checkpoint.dir`, and returns the table the job
is about, read back from storage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from callmart.plans import erasure, history, pipeline
from callmart.plans.dashboard import dashboard_tiles
from callmart.session import work_dir
from callmart.sources.feeds import FEEDS, read_feed
from callmart.sources.store import TableStore

# The pull that starts 2025-03-17T00:00:00Z (epoch seconds / 120): the
# boundary between the stored history and the late batch in the upsert jobs.
LATE_BATCH_PULL = 14518080

# Two-minute pulls in one day of schedule.
PULLS_PER_DAY = 720

# Abandoned calls about billing, in two weeks.
STORED_DASHBOARD_SELECTION = {
    "Is_Answered": [0],
    "Skill_Name": ["Billing EN", "Billing FR", "Billing DE", "Billing NL"],
    "Week": [11, 12],
}

RAW_LAYER_COLUMNS = ("raw_key", "payload", "deliveries", "first_pull_id", "last_pull_id")


def load_raw(spark: SparkSession, feeds_dir: str, table: str, out_dir: str | None = None) -> DataFrame:
    """Load every record of one feed into its raw layer; returns the stored
    layer (one merged document per natural key)."""
    out = out_dir or work_dir(spark, f"load_raw_{FEEDS[table].entity}")
    return pipeline.load_raw_feed(spark, feeds_dir, table, out).select(*RAW_LAYER_COLUMNS)


def build(spark: SparkSession, feeds_dir: str, table: str, out_dir: str | None = None) -> DataFrame:
    """Upsert one curated table from its feed; returns the stored table."""
    return pipeline.build_curated(spark, feeds_dir, table, out_dir or work_dir(spark, f"build_{table}"))


def build_dim_users(spark, feeds_dir, out_dir=None):
    return build(spark, feeds_dir, "dim_users", out_dir)


def build_dim_queue(spark, feeds_dir, out_dir=None):
    return build(spark, feeds_dir, "dim_queue", out_dir)


def build_dim_division(spark, feeds_dir, out_dir=None):
    return build(spark, feeds_dir, "dim_division", out_dir)


def build_dim_skills(spark, feeds_dir, out_dir=None):
    return build(spark, feeds_dir, "dim_skills", out_dir)


def build_dim_qualification(spark, feeds_dir, out_dir=None):
    return build(spark, feeds_dir, "dim_qualification", out_dir)


def build_fact_calls(spark, feeds_dir, out_dir=None):
    return build(spark, feeds_dir, "fact_calls", out_dir)


def build_fact_call_skills(spark, feeds_dir, out_dir=None):
    return build(spark, feeds_dir, "fact_call_skills", out_dir)


def feed_quarantine(spark: SparkSession, feeds_dir: str, out_dir: str | None = None) -> DataFrame:
    """Store the feed records that cannot load, and their counts; returns the records."""
    return pipeline.quarantine_feeds(spark, feeds_dir, out_dir or work_dir(spark, "quarantine")).read(pipeline.QUARANTINE_TABLE)


def feed_quarantine_counts(spark: SparkSession, feeds_dir: str, out_dir: str | None = None) -> DataFrame:
    """Store the feed records that cannot load, and their counts; returns the counts."""
    store = pipeline.quarantine_feeds(spark, feeds_dir, out_dir or work_dir(spark, "quarantine"))
    return store.read(pipeline.QUARANTINE_COUNTS_TABLE)


def data_quality_report(spark: SparkSession, feeds_dir: str, out_dir: str | None = None) -> DataFrame:
    """Data-quality counts from landed conversation records to the call fact, stored
    beside the curated tables."""
    return pipeline.report_quality(spark, feeds_dir, out_dir or work_dir(spark, "data_quality"))


def dashboard_from_curated_tables(spark: SparkSession, feeds_dir: str, out_dir: str | None = None, chosen=None) -> DataFrame:
    """Bring the curated tables up to date, then serve the dashboard from them alone."""
    out = out_dir or work_dir(spark, "dashboard")
    pipeline.etl_end_to_end(spark, feeds_dir, out)
    return stored_dashboard(spark, out, STORED_DASHBOARD_SELECTION if chosen is None else chosen)


def stored_dashboard(spark: SparkSession, tables_dir: str, chosen) -> DataFrame:
    """Every dashboard tile under one selection, read from stored curated tables only."""
    store = TableStore(spark, tables_dir)
    dims = {name: pipeline.curated_table(store, table) for name, table in pipeline.DIMENSION_TABLES.items()}
    calls, bridge = (pipeline.curated_table(store, t) for t in pipeline.CALL_TABLES)
    return dashboard_tiles(calls, bridge, dims, chosen)


def etl_end_to_end(spark: SparkSession, feeds_dir: str, out_dir: str | None = None) -> DataFrame:
    return pipeline.etl_end_to_end(spark, feeds_dir, out_dir or work_dir(spark, "etl"))


def _history_then_batch(spark, feeds_dir, tables, split_pull, out_dir, purpose) -> TableStore:
    """Build the tables from feed rows before `split_pull`, then apply the
    rows from it on as one incremental batch."""
    store = TableStore(spark, out_dir or work_dir(spark, purpose))
    history = pipeline.read_feeds(spark, feeds_dir, tables, where=F.col("pull_id") < split_pull)
    late = pipeline.read_feeds(spark, feeds_dir, tables, where=F.col("pull_id") >= split_pull)
    pipeline.apply_batch(spark, store, history, 1)
    pipeline.apply_batch(spark, store, late, 2)
    return store


def upsert_curated_calls(spark, feeds_dir, out_dir=None, split_pull=LATE_BATCH_PULL) -> DataFrame:
    """Upsert a late batch of conversation records into existing raw and
    curated call tables; returns the final call fact."""
    store = _history_then_batch(spark, feeds_dir, ("call_feed",), split_pull, out_dir, "upsert_curated_calls")
    return pipeline.curated_table(store, "fact_calls")


def upsert_call_skill_bridge(spark, feeds_dir, out_dir=None, split_pull=LATE_BATCH_PULL) -> DataFrame:
    """Replace each touched call's skill set from a late batch; returns the
    final bridge."""
    store = _history_then_batch(spark, feeds_dir, ("call_feed",), split_pull, out_dir, "upsert_call_skill_bridge")
    return pipeline.curated_table(store, "fact_call_skills")


def upsert_curated_dimensions(spark, feeds_dir, out_dir=None, split_pull=LATE_BATCH_PULL) -> DataFrame:
    """Upsert later lookup snapshots into the five dimensions (removed
    entities stay); returns every dimension's IDs and labels."""
    lookups = ("user_feed", "queue_feed", "division_feed", "skill_feed", "wrapup_feed")
    store = _history_then_batch(spark, feeds_dir, lookups, split_pull, out_dir, "upsert_curated_dimensions")
    from callmart.plans.model import DIMENSIONS

    parts = []
    for name, spec in DIMENSIONS.items():
        dim = pipeline.curated_table(store, pipeline.DIMENSION_TABLES[name])
        parts.append(dim.select(F.lit(name).alias("dimension"), F.col(spec.id_col).alias("Dim_Id"),
                                F.col(spec.label_col).alias("Dim_Label")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def replay_curated_from_raw(spark, feeds_dir, out_dir=None) -> DataFrame:
    """Load everything, then rebuild all curated tables from the raw layers
    alone. Returns the rebuilt call fact."""
    out = out_dir or work_dir(spark, "replay_curated_from_raw")
    pipeline.etl_end_to_end(spark, feeds_dir, out)
    store = TableStore(spark, out)
    pipeline.rebuild_curated(spark, store)
    return pipeline.curated_table(store, "fact_calls")


def incremental_pull_replay(spark, feeds_dir, out_dir=None, pulls_per_step=PULLS_PER_DAY) -> DataFrame:
    """Apply the feeds in increasing pull order, `pulls_per_step` pulls at a
    time, until the last pull; returns the curated call fact."""
    out = out_dir or work_dir(spark, "incremental_pull_replay")
    return pipeline.replay_pulls(spark, feeds_dir, out, pulls_per_step)


def load_raw_conversations(spark, feeds_dir, out_dir=None):
    return load_raw(spark, feeds_dir, "call_feed", out_dir)


def load_raw_users(spark, feeds_dir, out_dir=None):
    return load_raw(spark, feeds_dir, "user_feed", out_dir)


def load_raw_queues(spark, feeds_dir, out_dir=None):
    return load_raw(spark, feeds_dir, "queue_feed", out_dir)


def load_raw_divisions(spark, feeds_dir, out_dir=None):
    return load_raw(spark, feeds_dir, "division_feed", out_dir)


def load_raw_skills(spark, feeds_dir, out_dir=None):
    return load_raw(spark, feeds_dir, "skill_feed", out_dir)


def load_raw_wrapup_codes(spark, feeds_dir, out_dir=None):
    return load_raw(spark, feeds_dir, "wrapup_feed", out_dir)


def build_dimension_history(spark: SparkSession, feeds_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the dated history of the five dimensions as a table; returns it as stored."""
    store = TableStore(spark, out_dir or work_dir(spark, "dimension_history"))
    store.write(history.HISTORY_TABLE, history.full_history(spark, feeds_dir), store.next_version())
    return store.read(history.HISTORY_TABLE)


def erase_departed_agents(spark: SparkSession, feeds_dir: str, out_dir: str | None = None) -> DataFrame:
    """Bring the users dimension up to date, then erase the names and addresses of agents
    whom the latest snapshot lacks from all stored layers. Returns the dimension as stored,
    with a flag for those agents."""
    out = out_dir or work_dir(spark, "erase_departed_agents")
    pipeline.build_curated(spark, feeds_dir, "dim_users", out)
    latest_pull = read_feed(spark, feeds_dir, "user_feed").agg(F.max("pull_id")).first()[0] or 0
    store = TableStore(spark, out)
    erasure.erase_departed(store, latest_pull)
    return erasure.agents_after_erasure(store, latest_pull)
