"""Approximate distinct counts stay within their stated error of the exact
counts: 5% relative, or 3 calls when the exact count is under 60."""

from __future__ import annotations

from callmart.plans import reports


def within(estimate: float, exact: int) -> bool:
    return abs(estimate - exact) <= (3 if exact < 60 else 0.05 * exact)


def test_total_calls_estimate(spark, sf01):
    got = reports.approx_total_calls(spark, sf01).first()
    assert within(got.estimated_calls, reports.total_calls(spark, sf01).first().total_calls)
    assert got.exact_incomplete == reports.incomplete_records(spark, sf01).first().incomplete_records


def test_per_queue_estimates(spark, sf01):
    estimates = {r.Queue_Id: r for r in reports.approx_calls_per_queue(spark, sf01).collect()}
    exact = {r.Queue_Id: r for r in reports.queue_summary(spark, sf01).collect()}
    assert estimates.keys() == exact.keys()
    for queue, e in exact.items():
        assert within(estimates[queue].estimated_calls, e.total_calls)
        assert within(estimates[queue].estimated_answered, e.answered_calls)
        assert estimates[queue].Queue_Name == e.Queue_Name
