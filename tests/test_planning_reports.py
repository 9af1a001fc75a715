"""Forecast, gaps between pulls and activity summaries."""

from __future__ import annotations

import datetime as dt
import json
from collections import defaultdict

from feeds import feed_rows, write_feeds
from pyspark.sql import functions as F

from callmart.functions.columns import parse_instant
from callmart.plans import coverage, forecast, layers
from callmart.sources.feeds import read_feed

UTC = dt.timezone.utc


def test_forecast_beats_last_week(spark, sf01):
    calls = layers.call_fact(spark, sf01).select("Queue_Id", "Start_Time").cache()
    rows = forecast.forecast(calls).collect()
    days = [forecast.START + dt.timedelta(d) for d in range(7)]
    counts = defaultdict(int)
    for c in calls.where("Queue_Id is not null and Start_Time is not null").collect():
        counts[c.Queue_Id, c.Start_Time.date()] += 1
    known = {q for q, day in counts if day < forecast.START}
    assert sorted((r.Queue_Id, r.CalendarDate) for r in rows) == sorted((q, d) for q in known for d in days)
    for r in rows:
        assert r.actual_calls == counts[r.Queue_Id, r.CalendarDate] and r.expected_calls >= 0
        assert r.last_week_calls == counts[r.Queue_Id, r.CalendarDate - dt.timedelta(7)]
    error = lambda name: sum(abs(r[name] - r.actual_calls) for r in rows)
    assert error("expected_calls") < 0.9 * error("last_week_calls")

    # Calls that start later change no forecast.
    later = calls.where((F.col("Start_Time") < F.lit(forecast.START)) | (F.hash("Start_Time") % 2 == 0))
    expected = lambda found: {(r.Queue_Id, r.CalendarDate): r.expected_calls for r in found}
    assert expected(forecast.forecast(later).collect()) == expected(rows)


def test_steady_queue_is_forecast_as_it_was(spark):
    start = dt.date(2025, 3, 24)
    times = [dt.datetime(2025, 3, 3, 12) + dt.timedelta(d) for d in range(21) if d % 7 < 5 for _ in range(4)]
    calls = spark.createDataFrame([("q", t) for t in times] + [("new", dt.datetime(2025, 3, 25)), (None, times[0]), ("q", None)], "Queue_Id string, Start_Time timestamp")
    got = {r.CalendarDate.weekday(): round(r.expected_calls, 6) for r in forecast.forecast(calls, start).collect()}
    assert got == {0: 4, 1: 4, 2: 4, 3: 4, 4: 4, 5: 0, 6: 0}
    assert forecast.forecast(calls.limit(0), start).collect() == []


def gaps_by_hand(windows):
    """Gaps between windows by a walk in order of start, and the pulls to load, by trial."""
    end, found = None, []
    for a, b in sorted(windows):
        if end is not None and a > end:
            span = range(int(end.timestamp()) // 120 - 3, int(a.timestamp()) // 120 + 5)
            ids = [p for p in span if p * 120 > end.timestamp() and p * 120 - 180 < a.timestamp()]
            found.append((end, a, min(ids), max(ids)))
        end = b if end is None else max(end, b)
    return found


def as_utc(rows):
    return sorted((a.replace(tzinfo=UTC), b.replace(tzinfo=UTC), *ids) for a, b, *ids in rows)


def test_gaps_equal_a_walk_in_order(spark, odd):
    texts = read_feed(spark, odd, "call_feed").select(parse_instant("pull_start"), parse_instant("pull_end")).distinct()
    windows = [(a.replace(tzinfo=UTC), b.replace(tzinfo=UTC)) for a, b in texts.collect() if a and b and a < b]
    assert as_utc(coverage.pull_coverage_gaps(spark, odd).collect()) == gaps_by_hand(windows)


def test_one_missed_pull_long_windows_and_midnight(spark):
    at = lambda minutes: dt.datetime(2025, 3, 9, 23, 50, tzinfo=UTC) + dt.timedelta(minutes=minutes)
    spans = [(-1, 2), (1, 4), (5, 8), (5, 8), (7, 10), (28, 3000), (40, 50), (3001, 3002), (70, 60)]
    iso = lambda m: at(m).strftime("%Y-%m-%dT%H:%M:%SZ")
    rows = feed_rows([{} for _ in spans])
    for row, (a, b) in zip(rows, spans):
        row |= {"pull_start": iso(a), "pull_end": iso(b)}
    rows += feed_rows([{}], 2, 2)  # bounds that are no times
    got = as_utc(coverage.pull_coverage_gaps(spark, write_feeds(spark, {"call_feed": rows})).collect())
    assert got == gaps_by_hand([(at(a), at(b)) for a, b in spans if a < b])
    assert [(b - a).total_seconds() / 60 for a, b, *_ in got] == [1, 18, 1] and got[0][2] == got[0][3]


def activity_by_hand(rows):
    """Exact numbers of deliveries, calls and agents per period."""
    found = defaultdict(lambda: ([], set(), set()))
    first = min(dt.datetime.fromtimestamp(r.pull_id * 120, UTC).date() for r in rows)
    for r in {(r.page_id, r.position): r for r in rows}.values():
        try:
            body = json.loads(r.body)
        except ValueError:
            continue
        if not isinstance(body, dict) or body.get("conversationId") is None:
            continue
        agent = ((body.get("participants") or [{}])[0] or {}).get("userId")
        agent = agent if isinstance(agent, str) or agent is None else json.dumps(agent)
        day = dt.datetime.fromtimestamp(r.pull_id * 120, UTC).date()
        for key in (("day", day), ("week", day - dt.timedelta(day.weekday())), ("all", first)):
            found[key][0].append(1)
            found[key][1].add(json.dumps(body["conversationId"]))
            if agent is not None:
                found[key][2].add(agent.translate({ord(c): None for c in '[]"'}) if agent.startswith("[") else agent)
    return {k: tuple(map(len, v)) for k, v in found.items()}
