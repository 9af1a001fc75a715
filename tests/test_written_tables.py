"""Builders and reports that store their tables, and reports over stored tables."""

from __future__ import annotations

import pytest

from callmart.plans import jobs, model, pipeline, reports
from callmart.sources.store import TableStore
from feeds import feed_rows, write_feeds


def call(key, start, end, queue="q1", user="u1", state="connected", skills=()):
    """A made-up conversation on 10 March 2025 (week 11)."""
    times = {"startTime": f"2025-03-{start}Z", "endTime": f"2025-03-{end}Z"}
    who = {"userId": user, "queueId": queue, "state": state, "skills": [{"id": s} for s in skills]}
    return {"conversationId": key, **times, "participants": [who]}


CALLS = [
    call("a", "10T10:00:00", "10T10:10:00", skills=("s1", "s2")),
    call("b", "10T10:05:00", "10T10:06:00", state="Connected", skills=("s1",)),
    call("c", "10T10:10:00", "10T10:20:00", state="alerting", skills=("s2",)),
    call("d", "17T23:50:00", "18T00:10:00", queue=None, user=None, state=None),
]
LOOKUPS = {"queue_feed": [{"id": "q1", "name": "Main"}], "skill_feed": [{"id": "s1", "name": "One"}, {"id": "s2", "name": "Two"}]}


@pytest.fixture(scope="module")
def landing(spark):
    tables = {t: feed_rows(rows, page_id=9, lookup=True) for t, rows in LOOKUPS.items()}
    # The second pull repeats "a", and has a deliberately corrupted body.
    again = feed_rows([CALLS[0], "{"], pull_id=4, page_id=2)
    return write_feeds(spark, tables | {"call_feed": feed_rows(CALLS) + again})


def rows(df):
    return sorted((tuple(r) for r in df.collect()), key=str)


@pytest.mark.parametrize("table", pipeline.CURATED_TABLES)
def test_builders_store_their_table(spark, sf001, tmp_path, table):
    first = rows(getattr(jobs, f"build_{table}")(spark, sf001, str(tmp_path)))
    again = rows(getattr(jobs, f"build_{table}")(spark, sf001, str(tmp_path)))
    stored = TableStore(spark, str(tmp_path)).read(table)
    assert first == again == rows(stored)
    want = getattr(reports, table)(spark, sf001)
    assert stored.columns == want.columns
    assert rows(stored.drop("etl_loaded_at")) == rows(want.drop("etl_loaded_at"))


def test_quarantine_and_quality_are_stored(spark, landing, tmp_path):
    assert [r[:5] for r in rows(jobs.feed_quarantine(spark, landing, str(tmp_path)))] == [("call_feed", 2, 1, 4, "malformed")]
    assert rows(jobs.feed_quarantine_counts(spark, landing, str(tmp_path))) == [("call_feed", "malformed", 1)]
    got = {r.metric: r.value for r in jobs.data_quality_report(spark, landing, str(tmp_path)).collect()}
    assert (got["call_records"], got["calls"], got["malformed_bodies"], got["bridge_rows"]) == (6, 4, 1, 4)
    assert rows(TableStore(spark, str(tmp_path)).read("data_quality")) == sorted(got.items(), key=str)


def test_stored_dashboard_obeys_every_filter(spark, landing, tmp_path):
    pipeline.etl_end_to_end(spark, landing, str(tmp_path))
    chosen = {"Is_Answered": [0], "Skill_Name": ["One"], "Week": [11]}
    tiles = jobs.stored_dashboard(spark, str(tmp_path), chosen)
    assert rows(tiles.select("tile", "dim_id", "dim_label", "total_calls")) == [
        ("agent", "u1", "UNKNOWN", 1), ("day", "2025-03-10", None, 1), ("hour", "10", None, 1), ("kpi", None, None, 1),
        ("queue", "q1", "Main", 1), ("skill", "s1", "One", 1), ("wrapup", None, "UNKNOWN", 1),
    ]
    none = jobs.stored_dashboard(spark, str(tmp_path), {"Skill_Name": ["Two"], "Week": [12]})
    assert rows(none.select("tile", "total_calls")) == [("kpi", 0)]


def test_backfill_reports_what_changed(spark, landing, tmp_path):
    store = TableStore(spark, str(tmp_path))
    later = pipeline.read_feeds(spark, landing, ("call_feed",), where="pull_id > 1")
    pipeline.apply_batch(spark, store, later, 1)
    pipeline.apply_batch(spark, store, {t: r for t, r in pipeline.read_feeds(spark, landing).items() if t != "call_feed"}, 2)
    got = {r.table_name: tuple(r)[1:] for r in pipeline.backfill(spark, landing, str(tmp_path), 1, 3).collect()}
    assert got["fact_calls"] == (1, 4, 3, 0, 0)
    assert got["fact_call_skills"] == (2, 4, 2, 0, 0)
    assert got["dim_queue"] == (1, 1, 0, 0, 0) and got["dim_users"] == (0, 0, 0, 0, 0)
    again = {tuple(r)[3:] for r in pipeline.backfill(spark, landing, str(tmp_path), 1, 3).collect()}
    assert again == {(0, 0, 0)}


def test_agent_states_keep_their_spelling(spark, landing):
    third = pytest.approx(1 / 3)
    assert rows(reports.agent_state_mix(spark, landing)) == [
        ("u1", "UNKNOWN", "Connected", "other", 1, third), ("u1", "UNKNOWN", "alerting", "alerting", 1, third),
        ("u1", "UNKNOWN", "connected", "connected", 1, third), (None, "UNKNOWN", None, "missing", 1, 1.0),
    ]


def test_trend_compares_with_the_week_before(spark, landing):
    got = {(str(r.CalendarDate), r.Queue_Id): tuple(r)[2:] for r in reports.queue_daily_trend(spark, landing).collect()}
    assert got == {
        ("2025-03-10", "q1"): ("Main", 3, pytest.approx(1 / 3), 420.0, None, None, None),
        ("2025-03-17", "q1"): ("Main", 0, None, None, -3, None, None),
        ("2025-03-17", None): ("UNKNOWN", 1, 1.0, 1200.0, 1, None, None),
    }


def test_late_deliveries_per_pull(spark, landing):
    assert rows(reports.late_delivery_profile(spark, landing)) == [(1, 4, 0, 0, None, None), (4, 1, 1, 1, 360.0, 360)]


def test_peaks_do_not_count_calls_that_only_touch(spark, landing):
    got = {(str(r.CalendarDate), r.Queue_Id): (r.peak_calls, str(r.peak_at)) for r in reports.queue_peak_concurrency(spark, landing).collect()}
    assert got == {
        ("2025-03-10", "q1"): (2, "2025-03-10 10:05:00"),
        ("2025-03-17", None): (1, "2025-03-17 23:50:00"),
        ("2025-03-18", None): (1, "2025-03-18 00:00:00"),
    }


def test_first_load_keeps_no_records_on_the_executors(spark, tmp_path, monkeypatch):
    from pyspark.sql.classic.dataframe import DataFrame as Rows

    kept = []
    persist = Rows.persist
    monkeypatch.setattr(Rows, "persist", lambda self, *level: kept.append(self.columns) or persist(self, *level))
    feeds = write_feeds(spark, {"call_feed": feed_rows([{"conversationId": "c", "startTime": "2025-01-06T00:00:00Z"}])})
    raw = pipeline.load_raw_feed(spark, feeds, "call_feed", str(tmp_path / "out"))
    assert [r.raw_key for r in raw.collect()] == ['"c"']
    assert kept == []


def test_only_calls_of_several_documents_are_brought_together(spark, tmp_path):
    # Made-up keys: a list and a text that read as the same Interaction_Id, and two others.
    early = [call(["x"], "10T10:00:00", "10T10:01:00", skills=("s1", "s1")), call("y", "10T10:00:00", "10T10:01:00", skills=("s1",))]
    late = [call('["x"]', "11T10:00:00", "11T10:02:00", skills=("s1", "s2")), call("z", "11T10:00:00", "11T10:01:00")]
    feeds = write_feeds(spark, {"call_feed": feed_rows(early) + feed_rows(late, pull_id=800, page_id=2)})
    store = TableStore(spark, str(tmp_path))
    for version, pulls in enumerate(("pull_id < 800", "pull_id >= 800"), 1):
        pipeline.apply_batch(spark, store, pipeline.read_feeds(spark, feeds, ("call_feed",), where=pulls), version)
    want = [('["x"]', 120), ("y", 60), ("z", 60)], [('["x"]', "s1"), ('["x"]', "s2"), ("y", "s1")]
    stored = lambda: tuple(rows(store.read(t).select("Interaction_Id", c)) for t, c in (("fact_calls", "Call_Duration_Seconds"), ("fact_call_skills", "Skill_Id")))
    assert stored() == want
    pipeline.rebuild_curated(spark, store)
    assert stored() == want
    raw = store.read("conversations_raw")
    for build in (model.build_fact_calls, model.build_fact_call_skills):
        assert "Exchange" not in build(raw, alone=True)._jdf.queryExecution().executedPlan().toString()
