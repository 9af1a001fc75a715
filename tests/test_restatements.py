"""Figures as first reported, against a call fact built anew for every midnight."""

from __future__ import annotations

import datetime as dt

from feeds import feed_rows, write_feeds
from pyspark.sql import functions as F

from callmart.operators.merge import latest_fields
from callmart.plans import layers, model, restatements
from callmart.sources.feeds import loadable_records, read_feed
from callmart.sources.store import TableStore

MIDNIGHT = 14518080  # the pull at 2025-03-17 00:00


def figures(calls, day=None):
    """{(date, dimension, ID): (calls, answered, duration)} by a plain count."""
    found = {}
    for c in calls:
        if c.Start_Time is None or day not in (None, c.Start_Time.date()):
            continue
        for dimension, key in (("queues", c.Queue_Id), ("wrapup_codes", c.WrapUpCode_Id)):
            n, answered, ms = found.get((c.Start_Time.date(), dimension, key), (0, 0, 0))
            found[c.Start_Time.date(), dimension, key] = (n + 1, answered + (c.Is_Answered == 1), ms + (c.Call_Duration_Ms or 0))
    return found


def restated(spark, feeds_dir):
    """The restated figures from one call fact for each midnight."""
    rows = read_feed(spark, feeds_dir, "call_feed").cache()
    final = figures(layers.call_fact(spark, feeds_dir).collect())
    last = rows.agg(F.max("pull_id")).first()[0]
    first = {}
    for day in {key[0] for key in final} | {dt.date(2025, 3, 2) + dt.timedelta(d) for d in range(36)}:
        pull = (day - dt.date(1969, 12, 31)).days * 720
        if pull <= last:
            records = loadable_records(rows.where(F.col("pull_id") <= pull), "conversationId")
            first |= figures(model.build_fact_calls(latest_fields(records, model.CONVERSATION_FIELDS)).collect(), day)
    none = (0, 0, 0)
    return {
        key: (first.get(key, none), final.get(key, none))
        for key in first.keys() | final.keys()
        if first.get(key, none) != final.get(key, none) and (key[0] - dt.date(1969, 12, 31)).days * 720 <= last
    }


def pairs(df):
    rows = df.collect()
    found = {tuple(r)[:3]: (tuple(r)[3::2], tuple(r)[4::2]) for r in rows}
    assert len(found) == len(rows)
    return found


def test_restated_figures_equal_a_build_for_every_midnight(spark, odd):
    want = restated(spark, odd)
    assert want and pairs(restatements.restated_daily_figures(spark, odd)) == want


def call(key, start, queue, end=None, state="connected"):
    return {"conversationId": key, "startTime": start, "endTime": end, "participants": [{"queueId": queue, "state": state}]}


def test_corrections_of_date_and_queue_and_a_second_run(spark, tmp_path):
    day = "2025-03-16T"
    early = [
        call("moved", day + "10:00:00Z", "q1", day + "10:01:00Z"),
        call("stays", day + "11:00:00Z", "q1", day + "11:01:00Z"),
        call(["twice"], day + "12:00:00Z", "q2", state="alerting"),
    ]
    late = [
        call("moved", "2025-03-15T10:00:00Z", "q3", "2025-03-15T10:01:00Z"),
        call('["twice"]', day + "13:00:00Z", "q2", day + "13:00:30Z"),  # the same ID, sent as text
        call("new", "2025-03-17T00:00:00Z", "q1"),
    ]
    at_midnight = feed_rows(early, MIDNIGHT, 1)
    feeds = write_feeds(spark, {"call_feed": at_midnight + feed_rows(late, MIDNIGHT + 1, 2)})
    out = str(tmp_path)
    got = pairs(restatements.restated_daily_figures(spark, feeds, out))
    d15, d16 = dt.date(2025, 3, 15), dt.date(2025, 3, 16)
    assert got == restated(spark, feeds) == {
        (d15, "queues", "q3"): ((0, 0, 0), (1, 1, 60_000)),
        (d15, "wrapup_codes", None): ((0, 0, 0), (1, 1, 60_000)),
        (d16, "queues", "q1"): ((2, 2, 120_000), (1, 1, 60_000)),
        (d16, "queues", "q2"): ((1, 0, 0), (1, 1, 30_000)),
        (d16, "wrapup_codes", None): ((3, 2, 120_000), (2, 2, 90_000)),
    }

    # A record that is landed afterwards, under an old pull, changes no stored figure.
    more = at_midnight + feed_rows(late, MIDNIGHT + 1, 2) + feed_rows([call("lost", day + "14:00:00Z", "q4")], MIDNIGHT, 3)
    more += feed_rows([call("next", "2025-03-17T09:00:00Z", "q1")], MIDNIGHT + 720, 4)
    store = TableStore(spark, out)
    of_day = lambda: sorted(store.read(restatements.FIRST_REPORTED_TABLE).where("CalendarDate = '2025-03-16'").collect(), key=str)
    stored = of_day()
    again = pairs(restatements.restated_daily_figures(spark, write_feeds(spark, {"call_feed": more}), out))
    assert again[d16, "queues", "q4"] == ((0, 0, 0), (1, 1, 0))
    assert stored and of_day() == stored
    assert store.parts(restatements.FIRST_REPORTED_TABLE) == {"2025-03-16", "2025-03-17"}


def test_no_records_at_all(spark):
    assert restatements.restated_daily_figures(spark, write_feeds(spark, {})).collect() == []
