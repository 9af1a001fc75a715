"""Hand-worked conversations through the whole model: raw merge, call fact,
bridge, measures and selections."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from callmart.plans import layers, measures, pipeline, reports, selection
from feeds import feed_rows, write_feeds

# Made-up conversation deliveries, in arrival order. The second c6 replaces
# the first, the record without an ID and the broken body are dropped, and
# one page is landed twice.
CALLS = [
    {"conversationId": "c1", "startTime": "2025-01-06T10:00:00Z", "endTime": "2025-01-06T10:05:00Z",
     "participants": [{"userId": "u1", "queueId": "q1", "divisionId": "d1", "purpose": "agent", "state": "connected",
                       "wrapupCodes": [{"code": "w1"}, {"code": "w2"}], "skills": [{"id": "s1"}, {"id": "s2"}, {"id": "s1"}]},
                      {"userId": "u2", "state": "disconnected", "skills": [{"id": "s3"}]}]},
    {"conversationId": "c2", "startTime": "2025-01-06T12:01:00+02:00", "endTime": "2025-01-06T10:06:01Z",
     "participants": [{"userId": ["u1"], "queueId": "[\"q1\"]", "divisionId": "d2", "purpose": "customer",
                       "state": "disconnected", "wrapupCodes": [], "skills": [{"id": "[\"s1\"]"}]}]},
    {"conversationId": "c3", "startTime": "2025-01-06T11:00:00.900Z", "endTime": "2025-01-06T11:00:01.100Z",
     "participants": [{"userId": "u2", "queueId": "q2", "skills": [{"id": None}]}]},
    {"conversationId": "c4", "startTime": "2025-01-06T11:10:00Z", "endTime": "2025-01-06T11:09:00Z",
     "participants": [{"userId": "u9", "queueId": "q2", "state": "Connected", "skills": []}]},
    {"conversationId": "c5", "startTime": "junk", "participants": []},
    {"conversationId": "c6", "startTime": "2025-01-07T09:00:00Z",
     "participants": [{"userId": "u2", "queueId": "q1", "state": "alerting", "skills": [{"id": "s2"}]}]},
]
LATER = [
    {"conversationId": "c6", "startTime": "2025-01-07T09:30:00Z", "endTime": "2025-01-08T10:30:00Z",
     "participants": [{"userId": "u2", "queueId": "q1", "state": "connected", "wrapupCodes": [{"code": "w2"}],
                       "skills": [{"id": "s1"}]}]},
    {"startTime": "2025-01-07T12:00:00Z"},
    '{"conversationId":"c7","startTime":',
]
QUEUES = [{"id": "q1", "name": " Main Line "}, {"id": "q2", "name": None}]
SKILLS = [{"id": "s1", "name": "Billing EN"}, {"id": "[\"s2\"]", "name": "Claims FR"}]


@pytest.fixture(scope="module")
def feeds_dir(spark):
    first = feed_rows(CALLS, pull_id=1, page_id=1)
    later = feed_rows(LATER, pull_id=2, page_id=2)
    return write_feeds(spark, {
        "call_feed": first + later + later,
        "queue_feed": feed_rows(QUEUES, pull_id=1, page_id=10, lookup=True),
        "skill_feed": feed_rows(SKILLS, pull_id=1, page_id=11, lookup=True),
    })


EXPECTED_FACT = {
    # call: user, queue, wrap-up, seconds, ms, answered, long, valid, incomplete
    "c1": ("u1", "q1", "w1", 300, 300000, 1, 0, 1, 0),
    "c2": ("u1", "q1", None, 301, 301000, 0, 1, 1, 0),
    "c3": ("u2", "q2", None, 1, 200, 1, 0, 1, 0),
    "c4": ("u9", "q2", None, -60, -60000, 0, 0, 0, 0),
    "c5": (None, None, None, None, None, 1, 0, 1, 1),
    "c6": ("u2", "q1", "w2", 90000, 90000000, 1, 1, 1, 0),
}


def test_call_fact(spark, feeds_dir):
    rows = layers.call_fact(spark, feeds_dir).collect()
    got = {
        r.Interaction_Id: (r.User_Id, r.Queue_Id, r.WrapUpCode_Id, r.Call_Duration_Seconds, r.Call_Duration_Ms,
                           r.Is_Answered, r.Is_Long_Call, r.Is_Valid_Record, r.Is_Incomplete_Record)
        for r in rows
    }
    assert got == EXPECTED_FACT
    c2 = next(r for r in rows if r.Interaction_Id == "c2")
    assert c2.Start_Time == dt.datetime(2025, 1, 6, 10, 1) and c2.Type_Appel == "customer"


def test_bridge_keeps_every_pair(spark, feeds_dir):
    got = {(r.Interaction_Id, r.Skill_Id, r.Is_Incomplete_Record) for r in layers.call_skill_bridge(spark, feeds_dir).collect()}
    assert got == {("c1", "s1", 0), ("c1", "s2", 0), ("c2", "s1", 0), ("c6", "s1", 0), ("c3", None, 1)}


def test_totals(spark, feeds_dir):
    r = measures.overall(layers.call_fact(spark, feeds_dir)).first()
    assert (r.total_calls, r.answered_calls, r.abandoned_calls) == (6, 4, 2)
    assert (r.avg_duration_hms, r.max_duration_hms, r.incomplete_records) == ("05:01:48", "25:00:00", 1)
    assert r.avg_duration_seconds == pytest.approx(18108.24)
    assert r.valid_duration_rate == pytest.approx(5 / 6)


def test_per_queue_with_labels(spark, feeds_dir):
    got = {(r.Queue_Id, r.Queue_Name, r.total_calls, r.answered_calls, r.avg_duration_hms)
           for r in reports.queue_summary(spark, feeds_dir).collect()}
    assert got == {("q1", "Main Line", 3, 2, "08:23:20"), ("q2", "UNKNOWN", 2, 1, "-00:00:29"),
                   (None, "UNKNOWN", 1, 1, None)}


def test_skill_selection_keeps_each_call_once(spark, feeds_dir):
    calls = layers.call_fact(spark, feeds_dir)
    kept = selection.filter_skill(calls, layers.call_skill_bridge(spark, feeds_dir),
                                  layers.dimension(spark, feeds_dir, "skills"), ["Billing EN", "Claims FR"])
    assert sorted(r.Interaction_Id for r in kept.collect()) == ["c1", "c2", "c6"]
    assert measures.overall(kept).first().avg_duration_hms == "08:23:20"


def test_skill_panel_counts_a_call_in_each_skill(spark, feeds_dir):
    got = {(r.Skill_Id, r.Skill_Name, r.total_calls) for r in reports.calls_per_skill(spark, feeds_dir).collect()}
    assert got == {("s1", "Billing EN", 3), ("s2", "Claims FR", 1), (None, "UNKNOWN", 1)}


def test_outcome_filter(spark, feeds_dir):
    calls = layers.call_fact(spark, feeds_dir)
    assert selection.filter_outcome(calls, ["Abandoned"]).count() == 2
    assert selection.filter_outcome(calls, ["Answered", "Abandoned"]).count() == 6
    assert selection.filter_outcome(calls, []).count() == 6


def test_quarantine_and_quality(spark, feeds_dir):
    q = {(r.feed, r.reason) for r in reports.feed_quarantine(spark, feeds_dir).collect()}
    assert q == {("call_feed", "missing_key"), ("call_feed", "malformed")}
    dq = {r.metric: r.value for r in reports.data_quality_report(spark, feeds_dir).collect()}
    assert dq["call_records"] == 9 and dq["repeated_rows"] == 3
    assert (dq["malformed_bodies"], dq["null_keys"], dq["calls"], dq["bridge_rows"]) == (1, 1, 6, 5)


def test_late_delivery_through_incremental_batches(spark, feeds_dir, tmp_path):
    # History first, then the later pull; the result equals a full build.
    store = pipeline.TableStore(spark, str(tmp_path))
    pipeline.apply_batch(spark, store, pipeline.read_feeds(spark, feeds_dir, where=F.col("pull_id") < 2), 1)
    before = {r.Interaction_Id: r.Call_Duration_Seconds for r in pipeline.curated_table(store, "fact_calls").collect()}
    assert before["c6"] is None
    pipeline.apply_batch(spark, store, pipeline.read_feeds(spark, feeds_dir, where=F.col("pull_id") >= 2), 2)
    after = {r.Interaction_Id: r.Call_Duration_Seconds for r in pipeline.curated_table(store, "fact_calls").collect()}
    assert after["c6"] == 90000
    bridge = {(r.Interaction_Id, r.Skill_Id) for r in pipeline.curated_table(store, "fact_call_skills").collect()}
    assert ("c6", "s2") not in bridge and ("c6", "s1") in bridge


def test_single_pull_steps_equal_one_step(spark, feeds_dir, tmp_path):
    by_pull = pipeline.replay_pulls(spark, feeds_dir, str(tmp_path / "one"), pulls_per_step=1)
    at_once = pipeline.replay_pulls(spark, feeds_dir, str(tmp_path / "all"), pulls_per_step=100)
    full = layers.call_fact(spark, feeds_dir)
    assert sorted(by_pull.collect()) == sorted(at_once.collect()) == sorted(full.collect())
