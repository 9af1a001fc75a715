"""Periods that no pull of conversations covered.

The schedule never catches up on missed runs by itself, so these are what to backfill.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from callmart.functions.columns import parse_instant
from callmart.sources.feeds import PULL_SECONDS, read_feed

#: A pull asks for the conversations of so many seconds before it.
WINDOW_SECONDS = 180


def uncovered(windows: DataFrame) -> DataFrame:
    """`gap_start` and `gap_end` of the longest periods between the first `start` and the
    last `end` that no window covers. Windows may repeat, overlap and contain others; each
    covers its start, but not its end.

    A window opens a gap behind it if all earlier ones have ended before. The latest end so
    far is taken within each day first, and then over the days, of which there are few.
    """
    days = windows.distinct().withColumn("day", F.to_date("start"))
    before = Window.partitionBy("day").orderBy("start").rowsBetween(Window.unboundedPreceding, -1)
    latest = days.groupBy("day").agg(F.max("end").alias("day_end"))
    earlier_days = Window.partitionBy(F.lit(0)).orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    latest = latest.select("day", F.max("day_end").over(earlier_days).alias("ended"))
    ends = days.withColumn("last", F.max("end").over(before)).join(latest, "day")
    return ends.select(F.greatest("last", "ended").alias("gap_start"), F.col("start").alias("gap_end")).where("gap_start < gap_end")


def pulls_at(start: Column, end: Column) -> tuple[Column, Column]:
    """The first and last scheduled pull whose window overlaps the time from `start` to `end`."""
    second = 1_000_000
    every = F.lit(PULL_SECONDS * second)

    def floored(micros: Column) -> Column:
        return F.call_function("div", micros - F.pmod(micros, every), every)

    return floored(F.unix_micros(start)) + 1, floored(F.unix_micros(end) + WINDOW_SECONDS * second - 1)


def pull_coverage_gaps(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """Every gap between pulls that landed conversations, with the pulls to load again, as
    `pipeline.backfill` takes them. A pull that landed nothing looks like one that never
    ran; pages whose bounds are no times, or in the wrong order, cover nothing."""
    rows = read_feed(spark, feeds_dir, "call_feed").select("pull_start", "pull_end").distinct()
    windows = rows.select(parse_instant("pull_start").alias("start"), parse_instant("pull_end").alias("end")).where("start < end")
    first, last = pulls_at(F.col("gap_start"), F.col("gap_end"))
    return uncovered(windows).select("gap_start", "gap_end", first.alias("first_pull_id"), last.alias("last_pull_id"))
