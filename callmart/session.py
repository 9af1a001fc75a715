"""Session settings the model depends on, and shared storage locations."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession


# Session settings the model relies on: calendar fields, bare dates and hour
# buckets are defined in UTC, and a JSON object that repeats a member name
# keeps its last value (as common JSON readers do) instead of failing to parse.
# Groupings that collect values sort their rows once; the hashed kind gives up after a few
# keys and sorts at each of its steps.
MODEL_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.variant.allowDuplicateKeys": "true",
    "spark.sql.execution.useObjectHashAggregateExec": "false",
}


def use_model_settings(spark: SparkSession) -> None:
    """Apply `MODEL_SETTINGS` to the session."""
    for key, value in MODEL_SETTINGS.items():
        if spark.conf.get(key, None) != value:
            spark.conf.set(key, value)


def shared_dir(spark: SparkSession) -> str | None:
    """The cluster's shared checkpoint folder (`spark.checkpoint.dir`), which
    every executor can read and write; None when the session has none."""
    d = spark.sparkContext.getCheckpointDir()
    if d:
        return d
    return spark.conf.get("spark.checkpoint.dir", None)


def work_dir(spark: SparkSession, purpose: str) -> str:
    """A new folder for one run's tables under the shared checkpoint folder.

    Without `spark.checkpoint.dir`, a session in local mode (one machine, so
    every executor thread sees the same disk) gets a new temporary folder;
    on a cluster this raises, since a machine-local folder would not be
    visible to every executor.
    """
    base = shared_dir(spark)
    if not base:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError(
                "spark.checkpoint.dir is not set; set it to a folder shared by all executors"
            )
        base = tempfile.mkdtemp(prefix="callmart-")
    return f"{base.rstrip('/')}/callmart/{purpose}/{uuid.uuid4().hex}"
