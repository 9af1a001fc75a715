"""Batches in any order, repeated or interrupted, end in the same tables."""

from __future__ import annotations

import datetime as dt
import os
import time

import pytest

from callmart.operators.merge import RAW_COLUMNS
from callmart.plans import pipeline
from callmart.sources.store import TableStore
from feeds import feed_rows, write_feeds

# Made-up deliveries: the second lacks the start and the participants of the first.
PULLS = {
    1: [{"conversationId": "c1", "startTime": "2025-01-06T10:00:00Z", "participants": [{"queueId": "q1", "skills": [{"id": "s1"}]}]}],
    2: [{"conversationId": "c1", "endTime": "2025-01-06T10:04:00Z"}, {"conversationId": "c2"}],
    3: [{"conversationId": "c1", "endTime": "2025-01-06T10:05:00Z"}, {"conversationId": "c2", "startTime": None}],
}
QUEUES = {1: [{"id": "q1", "name": "Old"}], 3: [{"id": "q1", "name": "New"}]}
LOADED = dt.datetime(2025, 1, 7, 12, tzinfo=dt.timezone.utc)


def batch(spark, *pulls):
    tables = {
        "call_feed": [r for p in pulls for r in feed_rows(PULLS[p], pull_id=p, page_id=p)],
        "queue_feed": [r for p in pulls for r in feed_rows(QUEUES.get(p, []), pull_id=p, page_id=10 + p, lookup=True)],
    }
    return write_feeds(spark, tables)


def tables(store):
    """Rows of the raw conversations and the curated tables."""
    raw = {tuple(r) for r in store.read("conversations_raw").select(*RAW_COLUMNS).collect()}
    names = [t for t in pipeline.CURATED_TABLES if store.read(t) is not None]
    return raw, {t: {tuple(r) for r in pipeline.curated_table(store, t).collect()} for t in names}


def test_any_order_gives_the_same_tables(spark, tmp_path):
    whole, mixed = TableStore(spark, str(tmp_path / "a")), TableStore(spark, str(tmp_path / "b"))
    pipeline.apply_batch(spark, whole, pipeline.read_feeds(spark, batch(spark, 1, 2, 3)), 1)
    for version, pulls in enumerate([(3,), (1,), (2, 3), (1,)], start=1):
        pipeline.apply_batch(spark, mixed, pipeline.read_feeds(spark, batch(spark, *pulls)), version)
    assert tables(mixed) == tables(whole)
    raw = {r.raw_key: r for r in whole.read("conversations_raw").collect()}
    assert raw['"c1"'].deliveries == 3 and "2025-01-06T10:00:00Z" in raw['"c1"'].payload


def test_a_rerun_finishes_every_interrupted_run(spark, tmp_path):
    first, both = batch(spark, 1), batch(spark, 1, 2, 3)
    done = str(tmp_path / "done")
    pipeline.etl_end_to_end(spark, first, done)
    pipeline.etl_end_to_end(spark, both, done)
    want = tables(TableStore(spark, done))
    stop, stopped = 0, True
    while stopped:
        out = str(tmp_path / str(stop))
        pipeline.etl_end_to_end(spark, first, out)
        store = TableStore(spark, out)
        try:
            pipeline.apply_batch(spark, store, pipeline.read_feeds(spark, both), store.next_version(), fail_after_writes=stop)
            stopped = False
        except pipeline.InterruptedBatch:
            pipeline.etl_end_to_end(spark, both, out)
        assert tables(store) == want, stop
        stop += 1
    assert stop > 4


def test_a_batch_writes_only_the_days_that_it_touches(spark, tmp_path):
    # Made-up calls first delivered on three days, of which the next batch revises the second.
    day = 720
    calls = {c: {"conversationId": c, "participants": [{"skills": [{"id": c}]}]} for c in "abc"}
    first = [r for i, c in enumerate("abc") for r in feed_rows([calls[c]], 1 + i * day, 1 + i)]
    store = TableStore(spark, str(tmp_path))
    apply = lambda rows: pipeline.apply_batch(spark, store, pipeline.read_feeds(spark, write_feeds(spark, {"call_feed": rows})), store.next_version())
    apply(first)
    tables = ("conversations_raw", "fact_calls", "fact_call_skills")
    days = lambda: {t: {(os.path.basename(f), os.path.dirname(f)) for f in store._folders(t, None, None)} for t in tables}
    before = days()
    revised = {"conversationId": "b", "participants": [{"queueId": "q", "skills": []}]}
    late = feed_rows([revised], 9 * day, 9)
    apply(late)
    for table, folders in days().items():
        assert {name for name, _ in before[table] - folders} == {"part=1970-01-02"} and len(folders) == 4
    assert {r.Interaction_Id: r.Queue_Id for r in store.read("fact_calls").collect()} == {"a": None, "b": "q", "c": None}
    assert {r.Interaction_Id for r in store.read("fact_call_skills").collect()} == {"a", "c"}
    after = days()
    apply(late)
    assert days() == after

    # An earlier delivery that lands late moves its call to another day.
    apply(feed_rows([calls["c"]], 2, 20))
    assert sorted(r.Interaction_Id for r in store.read("fact_calls").collect()) == ["a", "b", "c"]
    assert store.read("conversations_raw", parts={"1970-01-01"}).count() == 2


def test_a_raw_load_is_taken_up_by_the_next_run(spark, tmp_path):
    landing, out = batch(spark, 1, 2, 3), str(tmp_path / "out")
    pipeline.load_raw_feed(spark, landing, "call_feed", out)
    assert {r.Interaction_Id for r in pipeline.etl_end_to_end(spark, landing, out).collect()} == {"c1", "c2"}


@pytest.mark.parametrize("zone", ["America/New_York"])
def test_load_times_do_not_depend_on_the_zone(spark, tmp_path, zone):
    before = os.environ["TZ"]
    try:
        os.environ["TZ"] = zone
        time.tzset()
        spark.conf.set("spark.sql.session.timeZone", zone)
        pipeline.etl_end_to_end(spark, batch(spark, 1), str(tmp_path / "out"), LOADED)
        fact = TableStore(spark, str(tmp_path / "out")).read("fact_calls")
        assert fact.selectExpr("unix_timestamp(etl_loaded_at) t").first().t == int(LOADED.timestamp())
        assert spark.conf.get("spark.sql.session.timeZone") == "UTC"
    finally:
        os.environ["TZ"] = before
        time.tzset()
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def test_bodies_with_more_than_one_object_are_quarantined(spark):
    from callmart.sources.feeds import quarantine

    # Deliberately corrupted bodies.
    bad = ['{"id":"a"} x', '{"id":"a"}{"id":"b"}', '{"id":"a"}]', '{"id":"a"},0', '[{"id":"a"}]', '{"id":"a"}}', "1", ""]
    landing = write_feeds(spark, {"skill_feed": feed_rows([*bad, '{"id":"a"}', ' {"id":"b"} '], lookup=True)})
    assert sorted(r.position for r in quarantine(spark, landing, ("skill_feed",)).collect()) == list(range(len(bad)))
