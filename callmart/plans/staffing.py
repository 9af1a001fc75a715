"""How agents' days were filled, and how many agents each queue would have needed."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from callmart.plans import layers, measures

DAY_SECONDS = 86_400


def seconds(micros: F.Column) -> F.Column:
    return micros / F.lit(1_000_000.0)


def hourly_parts(calls: DataFrame) -> DataFrame:
    """The part of each call in every clock hour that it touches: `User_Id`, `hour`, `begins`,
    `ends`, and `first_of_day`, 1 for the call's first part on its date. A call covers its
    start, but not its end."""
    last = F.col("End_Time") - F.expr("INTERVAL 1 MICROSECOND")
    hours = F.sequence(F.date_trunc("hour", "Start_Time"), F.date_trunc("hour", last), F.expr("INTERVAL 1 HOUR"))
    parts = calls.where("User_Id IS NOT NULL AND End_Time > Start_Time").select(
        "User_Id", "Start_Time", "End_Time", F.explode(hours).alias("hour")
    )
    begins = F.greatest("Start_Time", "hour")
    return parts.select(
        "User_Id", "hour", begins.alias("begins"),
        F.least("End_Time", F.col("hour") + F.expr("INTERVAL 1 HOUR")).alias("ends"),
        (begins == F.greatest("Start_Time", F.date_trunc("day", "hour"))).cast("int").alias("first_of_day"),
    )


def occupancy(calls: DataFrame) -> DataFrame:
    """Per agent and UTC date with a call in progress: number of calls, first and last instant
    on a call, seconds with at least one and with several calls, and the longest pause.

    Each clock hour is settled by itself and the hours of a day are then put together. So
    an agent who takes a large part of all calls (an automated one) is spread over many
    tasks, and the calls of an hour are summed up by instant before any of them is sorted.
    """
    change = F.explode(F.array(
        F.struct(F.col("begins").alias("at"), F.lit(1).alias("change"), F.col("first_of_day").alias("calls")),
        F.struct(F.col("ends").alias("at"), F.lit(-1).alias("change"), F.lit(0).alias("calls")),
    )).alias("c")
    steps = hourly_parts(calls).select("User_Id", "hour", change).groupBy("User_Id", "hour", "c.at").agg(
        F.sum("c.change").alias("change"), F.sum("c.calls").alias("calls")
    )
    in_hour = Window.partitionBy("User_Id", "hour").orderBy("at")
    steps = steps.select(
        "User_Id", "hour", "at", "calls", F.sum("change").over(in_hour).alias("open"),
        (F.unix_micros(F.lead("at").over(in_hour)) - F.unix_micros("at")).alias("micros"),
    )
    hours = steps.groupBy("User_Id", "hour").agg(
        F.sum("calls").alias("calls"), F.min("at").alias("first_at"), F.max("at").alias("last_at"),
        F.sum(F.when(F.col("open") > 0, F.col("micros")).otherwise(0)).alias("busy"),
        F.sum(F.when(F.col("open") > 1, F.col("micros")).otherwise(0)).alias("parallel"),
        F.max(F.when(F.col("open") == 0, F.col("micros"))).alias("pause"),
    ).withColumn("CalendarDate", F.to_date("hour"))
    in_day = Window.partitionBy("User_Id", "CalendarDate").orderBy("hour")
    before = F.unix_micros("first_at") - F.unix_micros(F.lag("last_at").over(in_day))
    return hours.withColumn("before", before).groupBy("User_Id", "CalendarDate").agg(
        F.sum("calls").alias("calls"), F.min("first_at").alias("first_at"), F.max("last_at").alias("last_at"),
        seconds(F.sum("busy")).alias("busy_seconds"), seconds(F.sum("parallel")).alias("parallel_seconds"),
        seconds(F.coalesce(F.max(F.greatest("pause", "before")), F.lit(0))).alias("longest_pause_seconds"),
    )


def agent_daily_occupancy(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """How each agent's day was filled: time on calls, on several at once, and the longest pause."""
    found = measures.labelled(occupancy(layers.call_fact(spark, feeds_dir)), layers.dimension(spark, feeds_dir, "users"), "User_Id", "User_Name")
    return found.select(
        "User_Id", "CalendarDate", "User_Name", "calls", "first_at", "last_at", "busy_seconds", "parallel_seconds", "longest_pause_seconds"
    )


def agents_for(load: np.ndarray, mean_seconds: np.ndarray, answered: float, within: float) -> np.ndarray:
    """The fewest agents with whom a share `answered` of calls waits `within` seconds at most,
    by the Erlang C model.

    `load` is the mean number of calls in progress. With n agents, the chance that all lines of
    a system without a queue are taken follows from that of n - 1, and the chance to wait
    from it. All rows take their steps together until each has enough agents.
    """
    needed = np.zeros(len(load), np.int64)
    left, blocked, n = np.arange(len(load)), np.ones(len(load)), 0
    while len(left):
        n += 1
        a = load[left]
        blocked = a * blocked / (n + a * blocked)
        spare = n - a
        waits = n * blocked / np.where(spare > 0, spare + a * blocked, 1)
        enough = (spare > 0) & (1 - waits * np.exp(-np.maximum(spare, 0) * within / mean_seconds[left]) >= answered)
        needed[left[enough]] = n
        left, blocked = left[~enough], blocked[~enough]
    return needed


def staffing(calls: DataFrame, answered: float = 0.8, within: float = 20.0) -> DataFrame:
    """Per queue and clock hour: calls that start, agents who answered some, and the agents
    needed to answer a share `answered` of them in `within` seconds.

    The mean duration is that of all the queue's calls of over 0 and under 24 hours; without
    any, the need is NULL. It comes from the hourly sums, so calls are only read once.
    """
    if not 0 <= answered < 1:
        raise ValueError("the share of calls to answer in time must be at least 0 and less than 1")
    micros = F.unix_micros("End_Time") - F.unix_micros("Start_Time")
    usual = F.when((micros > 0) & (micros < DAY_SECONDS * 1_000_000), micros)
    hours = calls.where("Queue_Id IS NOT NULL AND Start_Time IS NOT NULL").groupBy(
        "Queue_Id", F.date_trunc("hour", "Start_Time").alias("hour_start")
    ).agg(
        F.count("*").alias("total_calls"),
        F.count_distinct(F.when(F.col("Is_Answered") == 1, F.col("User_Id"))).alias("agents_seen"),
        F.sum(usual).alias("_micros"), F.count(usual).alias("_n"),
    )
    queue = Window.partitionBy("Queue_Id")
    mean = seconds(F.try_divide(F.sum("_micros").over(queue), F.sum("_n").over(queue)))

    @F.pandas_udf("long")
    def needed(total: pd.Series, mean_seconds: pd.Series) -> pd.Series:
        known = mean_seconds.notna().to_numpy()
        h = mean_seconds.to_numpy(float)[known]
        found = pd.Series(pd.NA, index=total.index, dtype="Int64")
        found[known] = agents_for(total.to_numpy(float)[known] * h / 3600, h, answered, within)
        return found

    return hours.withColumn("_mean", mean).select(
        "Queue_Id", "hour_start", "total_calls", "agents_seen", needed("total_calls", "_mean").alias("agents_needed")
    )


def queue_staffing_gaps(spark: SparkSession, feeds_dir: str, answered: float = 0.8, within: float = 20.0) -> DataFrame:
    """Per queue and hour, the agents needed to answer calls in time beside those who answered,
    to find hours with too few."""
    found = staffing(layers.call_fact(spark, feeds_dir), answered, within)
    found = measures.labelled(found, layers.dimension(spark, feeds_dir, "queues"), "Queue_Id", "Queue_Name")
    return found.select("Queue_Id", "Queue_Name", "hour_start", "total_calls", "agents_seen", "agents_needed")
