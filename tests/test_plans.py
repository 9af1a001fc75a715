"""Physical plans stay on the JVM and scale: no Python UDFs, no cartesian
products, filters and column pruning reach the Parquet scan."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from callmart.plans import pipeline, reports
from callmart.plans.reports_sql import REPORT_SQL


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", sorted(REPORT_SQL))
def test_reports_have_no_python_or_cartesian_operators(spark, sf001, name):
    text = plan_text(getattr(reports, name)(spark, sf001))
    for bad in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert bad not in text, f"{name}: {bad}"


def test_pull_filter_and_pruning_reach_the_scan(spark, sf001):
    rows = pipeline.read_feeds(spark, sf001, ("call_feed",), where=F.col("pull_id") >= 14518080)["call_feed"]
    text = plan_text(rows.select("pull_id", "body"))
    assert "PushedFilters: [IsNotNull(pull_id), GreaterThanOrEqual(pull_id,14518080)]" in text
    assert "ReadSchema: struct<pull_id:bigint,body:string>" in text


def test_measures_scan_only_the_columns_they_need(spark, sf001):
    text = plan_text(reports.total_calls(spark, sf001))
    assert "fetched_at" not in text.split("ReadSchema")[1].split("\n")[0]


def test_merge_aggregates_partially_before_each_shuffle(spark, sf001):
    text = plan_text(reports.fact_calls(spark, sf001))
    assert "partial_max_by" in text


@pytest.mark.parametrize("name", ["call_skill_pairs", "orphan_dimension_keys", "queue_peak_concurrency"])
def test_conversations_are_typed_once(spark, sf001, name):
    text = plan_text(getattr(reports, name)(spark, sf001))
    assert "Filter isnotnull(from_json(StructField(conversationId" not in text
