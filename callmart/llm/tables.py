"""Reading the input tables and keeping intermediate ones."""

from __future__ import annotations

import ctypes
from collections.abc import Callable
from functools import wraps

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from callmart.session import work_dir

#: Rows handed to Python at once. Documents may be very long, so batches stay
#: small enough for a few hundred long texts to fit in a worker's memory.
BATCH_ROWS = 1000


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """One Parquet table of a folder, with batches sized for long texts."""
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", str(BATCH_ROWS))
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def stored(df: DataFrame, purpose: str) -> DataFrame:
    """`df` written to the shared checkpoint folder and read back.

    Later steps then start from files every executor can read, so a lost
    executor never forces the steps before to run again.
    """
    spark = df.sparkSession
    path = work_dir(spark, purpose)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def sampled(rows: DataFrame, key: str, most: int) -> DataFrame:
    """`rows`, or about `most` of them at most, chosen by a hash of `key`.

    Rows beyond the sample are dropped where they are read, so that what reaches the
    driver does not grow with the table.
    """
    place = F.pmod(F.xxhash64(key), F.lit(1 << 30))
    share = min(1.0, 1.1 * most / max(rows.count(), 1))
    return rows.where(place < int(share * (1 << 30))).orderBy(place, *rows.columns).limit(most)


def return_memory() -> None:
    """Hand freed memory back to the system, where the C library can.

    Python workers outlive their tasks. What one kept for a batch of long texts would add
    up with the others' and with the needs of later stages.
    """
    pa.default_memory_pool().release_unused()
    trim = getattr(ctypes.CDLL(None), "malloc_trim", None)
    if trim:
        trim(0)


def returning_memory(work: Callable) -> Callable:
    """`work` on one batch, which hands its memory back afterwards."""

    @wraps(work)
    def done(*batch):
        try:
            return work(*batch)
        finally:
            return_memory()

    return done
