"""Daily figures that later deliveries changed after they were first reported.

A day is reported at the midnight that ends it, from what had been delivered by then. Calls
still live at that time, and corrections days later, change its figures. What was first
reported is stored and stays as it is; comparing it with today's figures shows what changed.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from callmart.operators.keyed import latest_per_key
from callmart.operators.merge import latest_field_values
from callmart.plans import layers, model
from callmart.session import work_dir
from callmart.sources.feeds import PULL_SECONDS, loadable_records, read_feed, spread
from callmart.sources.store import TableStore

FIRST_REPORTED_TABLE = "first_reported_figures"
PULLS_PER_DAY = 86_400 // PULL_SECONDS
DIMENSIONS = {"queues": "Queue_Id", "wrapup_codes": "WrapUpCode_Id"}
FIGURES = ("calls", "answered", "duration_ms")


def closing(date: Column | str) -> Column:
    """The midnight that ends a date, as a number of days since 1970."""
    return F.unix_date(date) + 1


def calls_when_closed(records: DataFrame) -> DataFrame:
    """The calls of every date as they stood at the midnight that ended it, from the records
    delivered up to then.

    Deliveries are merged per call and day of delivery first, so a call has a state for each
    day that changed it. Each state holds until the next one; of the dates that some state of a
    call falls on, it is reported for those that closed in that time. Several raw
    documents can belong to one call, and the one that counts is chosen anew for each date.
    """
    arrived = F.ceil(F.col("pull_id") / PULLS_PER_DAY).cast("int")
    fields = model.CONVERSATION_FIELDS
    delivered = latest_field_values(records.withColumn("known", arrived), fields, per=("known",))
    so_far = Window.partitionBy("raw_key").orderBy("known")
    states = delivered.select(
        "raw_key", "known", F.lead("known").over(so_far).alias("changed"), F.max("last_arrival").over(so_far).alias("last_arrival"),
        *[F.last(f, ignorenulls=True).over(so_far).alias(f) for f in fields],
    )
    raw = states.select("raw_key", "last_arrival", "known", "changed", F.to_json(F.struct(*fields)).alias("payload"))
    rows = model.call_rows(raw, keep=("known", "changed")).withColumn("closes", closing(F.to_date("Start_Time")))
    # A call has few states, one for each day that delivered it.
    dates = F.collect_set("closes").over(Window.partitionBy("Interaction_Id"))
    valid = F.filter(dates, lambda d: (d >= F.col("known")) & (F.col("changed").isNull() | (d < F.col("changed"))))
    reported = rows.where("Interaction_Id IS NOT NULL").withColumn("reported", valid).withColumn("reported", F.explode("reported"))
    return latest_per_key(reported, ["Interaction_Id", "reported"], model.latest_call_order()).where("closes = reported")


def daily_figures(calls: DataFrame) -> DataFrame:
    """Calls, answered calls and their summed duration per date and queue, and per date and
    wrap-up code; calls without an ID form one group."""
    each = F.explode(F.array(*[F.struct(F.lit(d).alias("dimension"), F.col(c).alias("Dim_Id")) for d, c in DIMENSIONS.items()]))
    rows = calls.where("Start_Time IS NOT NULL").select(F.to_date("Start_Time").alias("CalendarDate"), "Is_Answered", "Call_Duration_Ms", each.alias("d"))
    return rows.groupBy("CalendarDate", "d.dimension", "d.Dim_Id").agg(
        F.count("*").alias("calls"), F.count_if(F.col("Is_Answered") == 1).alias("answered"),
        F.coalesce(F.sum("Call_Duration_Ms"), F.lit(0)).alias("duration_ms"),
    )


def report_closed_days(store: TableStore, records: DataFrame, first_pull: int, last_pull: int) -> None:
    """Store the figures of each date that closed between two pulls and has none stored yet.

    Every date is a part of its own, also one without calls, and a stored part is never
    written again, whatever arrives later.
    """
    epoch = dt.date(1970, 1, 1)
    closed = range(-(-first_pull // PULLS_PER_DAY), last_pull // PULLS_PER_DAY + 1)
    days = {str(epoch + dt.timedelta(n - 1)) for n in closed} - store.parts(FIRST_REPORTED_TABLE)
    figures = daily_figures(calls_when_closed(records)).withColumn("day", F.col("CalendarDate").cast("string"))
    if not store.versions(FIRST_REPORTED_TABLE):
        store.write(FIRST_REPORTED_TABLE, figures.limit(0), store.next_version(), part="day")
    if days:
        store.write(FIRST_REPORTED_TABLE, figures.where(F.col("day").isin(days)), store.next_version(), part="day", replaced=days)


def changed_figures(first: DataFrame, final: DataFrame, last_pull: int) -> DataFrame:
    """Groups whose `first` figures differ from the `final` ones, of dates closed by `last_pull`."""
    sides = {"first": first, "final": final}
    zero = F.lit(0).cast("long")
    rows = [
        df.select("CalendarDate", "dimension", "Dim_Id", *[(F.col(f) if s == side else zero).alias(f"{s}_{f}") for f in FIGURES for s in sides])
        for side, df in sides.items()
    ]
    values = [f"{s}_{f}" for f in FIGURES for s in sides]
    both = rows[0].unionByName(rows[1]).groupBy("CalendarDate", "dimension", "Dim_Id").agg(*[F.sum(v).alias(v) for v in values])
    differs = " OR ".join(f"first_{f} <> final_{f}" for f in FIGURES)
    return both.where(differs).where(closing("CalendarDate") <= last_pull // PULLS_PER_DAY)


def restated_daily_figures(spark: SparkSession, feeds_dir: str, out_dir: str | None = None) -> DataFrame:
    """Report the days that have closed since the last run, then list all reported figures that
    differ from today's, with both values."""
    store = TableStore(spark, out_dir or work_dir(spark, "restated_daily_figures"))
    rows = read_feed(spark, feeds_dir, "call_feed")
    first_pull, last_pull = rows.agg(F.min("pull_id"), F.max("pull_id")).first()
    if last_pull is None:
        first_pull, last_pull = 1, 0
    report_closed_days(store, loadable_records(spread(rows), "conversationId"), first_pull, last_pull)
    final = daily_figures(layers.call_fact(spark, feeds_dir))
    return changed_figures(store.read(FIRST_REPORTED_TABLE), final, last_pull)
