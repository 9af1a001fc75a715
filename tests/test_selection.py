"""Label joins and filters never add or drop calls, however Spark joins."""

from __future__ import annotations

import glob
import shutil

from callmart.plans import layers, selection
from feeds import feed_rows, write_feeds


def test_left_label_fills_null_and_unmatched(spark):
    calls = spark.createDataFrame([("c1", "u1"), ("c2", None), ("c3", "u9")], "Interaction_Id string, User_Id string")
    dim = spark.createDataFrame([("u1", "Ana")], "User_Id string, User_Name string")
    got = sorted((r.Interaction_Id, r.User_Name) for r in selection.left_label(calls, dim, "User_Id", "User_Name").collect())
    assert got == [("c1", "Ana"), ("c2", "UNKNOWN"), ("c3", "UNKNOWN")]


def test_shuffle_and_broadcast_labelling_agree(spark, sf001):
    calls = layers.call_fact(spark, sf001)
    dims = {name: layers.dimension(spark, sf001, name) for name, _, _ in selection.CALL_LABELS}
    cols = ["Interaction_Id", "User_Name", "Queue_Name", "Division_Name", "WrapUp_Label"]
    chosen = selection.label_calls(calls, dims).select(*cols).collect()
    hinted = {name: dim.hint("merge") for name, dim in dims.items()}
    shuffled = selection.label_calls(calls, hinted).select(*cols).collect()
    assert sorted(chosen) == sorted(shuffled)
    assert len(chosen) == calls.count()


def test_labels_follow_a_page_landed_between_two_reports(spark):
    from callmart.plans import reports

    call = {"conversationId": "c1", "startTime": "2025-01-06T10:00:00Z", "participants": [{"queueId": "q1"}]}
    landing = write_feeds(spark, {
        "call_feed": feed_rows([call]), "queue_feed": feed_rows([{"id": "q1", "name": "Old"}], lookup=True),
    })
    assert [r.Queue_Name for r in reports.calls_labeled(spark, landing).collect()] == ["Old"]
    renamed = write_feeds(spark, {"queue_feed": feed_rows([{"id": "q1", "name": "New"}], pull_id=2, page_id=2, lookup=True)})
    for page in glob.glob(f"{renamed}/queue_feed.parquet/part-*"):
        shutil.copy(page, f"{landing}/queue_feed.parquet/")
    assert [r.Queue_Name for r in reports.calls_labeled(spark, landing).collect()] == ["New"]


def test_filters_combine_with_and_between_and_or_within(spark):
    rows = spark.createDataFrame(
        [("a", "Main Line", 9), ("b", "Main Line", 20), ("c", "Other", 9), ("d", None, 9)],
        "Interaction_Id string, Queue_Name string, Hour int",
    )
    kept = selection.filter_values(rows, {"Queue_Name": ["Main Line", "Other"], "Hour": [9, 10], "Week": None})
    assert sorted(r.Interaction_Id for r in kept.collect()) == ["a", "c"]


def test_empty_selection_keeps_one_kpi_row(spark, sf001):
    from callmart.plans import reports

    rows = reports.dashboard_dataset(spark, sf001, chosen={"Division_Name": ["no such division"]}).collect()
    assert [(r.tile, r.dim_id, r.total_calls, r.answered_calls, r.answer_rate, r.avg_duration_hms) for r in rows] == [
        ("kpi", None, 0, 0, None, None)
    ]
