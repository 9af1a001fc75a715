"""Agents' days and the need for agents, against plain counts."""

from __future__ import annotations

import datetime as dt
from collections import defaultdict
from math import exp, factorial

import pytest

from callmart.plans import layers, staffing

DAY = dt.timedelta(1)
CALLS = "User_Id string, Start_Time timestamp, End_Time timestamp"


def occupied(calls):
    """Each agent's days by walking over all instants at which a call begins or ends."""
    parts = defaultdict(list)
    for c in calls:
        if None in (c.User_Id, c.Start_Time, c.End_Time) or c.End_Time <= c.Start_Time:
            continue
        midnight = dt.datetime.combine(c.Start_Time.date(), dt.time())
        while midnight < c.End_Time:
            parts[c.User_Id, midnight.date()].append((max(c.Start_Time, midnight), min(c.End_Time, midnight + DAY)))
            midnight += DAY
    found = {}
    for key, own in parts.items():
        changes = defaultdict(int)
        for a, b in own:
            changes[a] += 1
            changes[b] -= 1
        at = sorted(changes)
        times, run, pause, n = [0.0, 0.0], 0.0, 0.0, 0
        for a, b in zip(at, at[1:]):
            n += changes[a]
            length = (b - a).total_seconds()
            times = [t + length * (n > i) for i, t in enumerate(times)]
            run = 0.0 if n else run + length
            pause = max(pause, run)
        found[key] = (len(own), at[0], at[-1], *times, pause)
    return found


def by_day(rows):
    rows = rows.collect()
    found = {(r.User_Id, r.CalendarDate): tuple(r)[2:] for r in rows}
    assert len(found) == len(rows)
    return found


def assert_same(got, want):
    assert got.keys() == want.keys()
    for key, row in want.items():
        assert got[key][:3] == row[:3] and got[key][3:] == pytest.approx(row[3:], abs=1e-5)


def test_occupancy_equals_a_walk_over_all_calls(spark, odd):
    calls = layers.call_fact(spark, odd)
    want = occupied(calls.select("User_Id", "Start_Time", "End_Time").collect())
    got = staffing.agent_daily_occupancy(spark, odd)
    names = {r.User_Id: r.User_Name for r in layers.dimension(spark, odd, "users").collect()}
    assert all(r.User_Name == names.get(r.User_Id, "UNKNOWN") for r in got.collect())
    assert_same(by_day(got.drop("User_Name")), want)


def test_days_with_long_parallel_and_touching_calls(spark):
    at = lambda hours: dt.datetime(2025, 3, 3) + dt.timedelta(hours=hours)
    spans = [(1, 2), (2, 2.5), (1.5, 1.75), (6.25, 6.5), (9, 10), (23.5, 50), (24, 24.5), (30, 30), (32, 31)]
    rows = [("a", at(a), at(b)) for a, b in spans] + [("b", at(1), at(1.0001)), ("b", at(1), None), (None, at(1), at(2))]
    calls = spark.createDataFrame(rows, CALLS)
    got = by_day(staffing.occupancy(calls))
    assert_same(got, occupied(calls.collect()))
    assert got["a", dt.date(2025, 3, 3)][5] == 13.5 * 3600 and got["a", dt.date(2025, 3, 4)][3] == 86400
    assert staffing.occupancy(calls.limit(0)).collect() == []


def fewest_agents(calls, h):
    a, n = calls * h / 3600, 1
    while True:
        if n > a:
            w = a**n / factorial(n) * n / (n - a)
            if 1 - w / (w + sum(a**k / factorial(k) for k in range(n))) * exp(-(n - a) * 20 / h) >= 0.8:
                return n
        n += 1


def test_staffing_equals_the_formula(spark, odd):
    calls = layers.call_fact(spark, odd).collect()
    hours, lasting = defaultdict(list), defaultdict(list)
    for c in calls:
        if c.Queue_Id is None or c.Start_Time is None:
            continue
        hours[c.Queue_Id, c.Start_Time.replace(minute=0, second=0, microsecond=0)].append(c)
        if c.End_Time and dt.timedelta(0) < c.End_Time - c.Start_Time < DAY:
            lasting[c.Queue_Id].append((c.End_Time - c.Start_Time).total_seconds())
    want = {}
    for (queue, hour), own in hours.items():
        h = lasting[queue] and sum(lasting[queue]) / len(lasting[queue])
        agents = {c.User_Id for c in own if c.Is_Answered == 1} - {None}
        want[queue, hour] = (len(own), len(agents), fewest_agents(len(own), h) if h else None)
    rows = staffing.queue_staffing_gaps(spark, odd).collect()
    assert len(rows) == len(want)
    assert {(r.Queue_Id, r.hour_start): (r.total_calls, r.agents_seen, r.agents_needed) for r in rows} == want


def test_need_of_busy_hours_and_of_queues_without_durations(spark):
    start = dt.datetime(2025, 3, 3, 9)
    kind = "Queue_Id string, User_Id string, Start_Time timestamp, End_Time timestamp, Is_Answered int"
    rows = [("busy", str(i % 7), start, start + dt.timedelta(seconds=300), i % 2) for i in range(900)]
    rows += [("new", None, start, None, 1), ("new", "x", start, start + 2 * DAY, 0), (None, "x", start, None, 1)]
    got = {r.Queue_Id: tuple(r)[2:] for r in staffing.staffing(spark.createDataFrame(rows, kind)).collect()}
    assert got == {"busy": (900, 7, fewest_agents(900, 300)), "new": (2, 0, None)}
    with pytest.raises(ValueError):
        staffing.staffing(spark.createDataFrame(rows, kind), answered=1)
