"""Forecast of each queue's daily call volume for the coming week.

A queue's calls of a weekday are few and chance moves them a lot, so last week's value is a
poor guess. The forecast takes a queue's usual calls a week and spreads them over the
weekdays, as the queue itself does where it has enough calls to tell, and else as all
queues do.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from callmart.plans import layers

#: The week to plan.
START = dt.date(2025, 3, 24)
#: Weeks of history to learn from, and how much a week counts next to the one after it.
WEEKS = 8
DECAY = 0.7
#: Calls of its own from which a queue's weekdays weigh more than those of all queues.
OWN_CALLS = 1000.0


def weekly_levels(daily: DataFrame, start: dt.date) -> DataFrame:
    """`Queue_Id`, `weekday`, `expected_calls` from `calls` per `Queue_Id` and `CalendarDate`;
    dates from `start` on are not looked at."""
    day = F.date_sub(F.lit(start), 1)
    known = daily.where((F.col("CalendarDate") < F.lit(start)) & (F.datediff(day, "CalendarDate") < 7 * WEEKS))
    age = F.floor(F.datediff(day, "CalendarDate") / 7)
    weighted = known.select("Queue_Id", F.weekday("CalendarDate").alias("weekday"), age.alias("age"), F.pow(F.lit(DECAY), age).alias("w"), "calls")
    # A queue opened lately is judged by the weeks that it has had.
    weeks = (1 - F.pow(F.lit(DECAY), F.max("age") + 1)) / (1 - DECAY)
    total = F.sum(F.col("w") * F.col("calls"))
    level = weighted.groupBy("Queue_Id").agg(total.alias("own"), (total / weeks).alias("level"))
    pooled = weighted.groupBy("weekday").agg(total.alias("of_day"))  # seven rows
    shares = pooled.withColumn("usual", F.col("of_day") / F.sum("of_day").over(Window.partitionBy()))
    days = level.withColumn("weekday", F.explode(F.sequence(F.lit(0), F.lit(6))))
    own = weighted.groupBy("Queue_Id", "weekday").agg(total.alias("own_day"))
    joined = days.join(own, ["Queue_Id", "weekday"], "left").join(F.broadcast(shares.select("weekday", "usual")), "weekday", "left")
    usual = F.coalesce("usual", F.lit(0.0))
    share = (F.coalesce("own_day", F.lit(0.0)) + OWN_CALLS * usual) / (F.col("own") + OWN_CALLS)
    return joined.select("Queue_Id", "weekday", (F.col("level") * share).alias("expected_calls"))


def forecast(calls: DataFrame, start: dt.date = START) -> DataFrame:
    """The seven days from `start` on for each queue with a call before it: expected calls,
    those that came, and those of a week earlier.

    Only calls that started before `start` inform the forecast. Calls without a queue or a
    start time are left out.
    """
    daily = (
        calls.where("Queue_Id is not null and Start_Time is not null")
        .groupBy("Queue_Id", F.to_date("Start_Time").alias("CalendarDate"))
        .agg(F.count("*").alias("calls"))
    )
    first = daily.where(F.col("CalendarDate") < F.lit(start)).select("Queue_Id").distinct()
    days = first.withColumn("CalendarDate", F.explode(F.sequence(F.lit(start), F.date_add(F.lit(start), 6))))
    days = days.withColumn("weekday", F.weekday("CalendarDate")).join(weekly_levels(daily, start), ["Queue_Id", "weekday"], "left")
    actual = daily.withColumnRenamed("calls", "actual_calls")
    earlier = daily.select("Queue_Id", F.date_add("CalendarDate", 7).alias("CalendarDate"), F.col("calls").alias("last_week_calls"))
    found = days.join(actual, ["Queue_Id", "CalendarDate"], "left").join(earlier, ["Queue_Id", "CalendarDate"], "left")
    counts = [F.coalesce(c, F.lit(0)).alias(c) for c in ("actual_calls", "last_week_calls")]
    return found.select("Queue_Id", "CalendarDate", F.coalesce("expected_calls", F.lit(0.0)).alias("expected_calls"), *counts)


def forecast_queue_calls(spark: SparkSession, feeds_dir: str, start: dt.date = START) -> DataFrame:
    """The forecast over all landed calls."""
    return forecast(layers.call_fact(spark, feeds_dir), start)
