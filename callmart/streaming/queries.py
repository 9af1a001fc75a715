"""Streaming jobs as functions of `(spark, landing_dir)`.

Each runs the checkpointed ingest stream over the feeds landed in
`landing_dir` until everything landed is consumed, then returns the table
the job maintains. Tables and checkpoints go to `out_dir`, by default a new
folder under the session's shared `spark.checkpoint.dir`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from callmart.plans import pipeline
from callmart.session import work_dir
from callmart.sources.feeds import FEEDS
from callmart.sources.store import TableStore


def _dirs(spark: SparkSession, purpose: str, out_dir: str | None) -> tuple[str, str]:
    base = out_dir or work_dir(spark, purpose)
    return f"{base}/tables", f"{base}/checkpoint"


def late_call_view(store: TableStore) -> DataFrame:
    """Current row per call with its delivery count and last pull, from the
    raw layer and the call fact."""
    raw = store.read("conversations_raw")
    per_call = raw.groupBy(pipeline.key_value_text(F.col("raw_key")).alias("Interaction_Id")).agg(
        F.sum("deliveries").cast("long").alias("deliveries"),
        F.max("last_pull_id").alias("last_pull_id"),
    )
    fact = pipeline.curated_table(store, "fact_calls")
    return fact.join(per_call, "Interaction_Id", "left").select(
        "Interaction_Id", "deliveries", "last_pull_id", "End_Time", "WrapUpCode_Id", "Is_Answered", "Call_Duration_Ms"
    )
