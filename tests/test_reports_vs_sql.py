"""Every report equals its independent DuckDB statement over the same feeds."""

from __future__ import annotations

import pytest

from callmart.plans import reports
from callmart.plans.reports_sql import REPORT_SQL, report_sql
from compare import duck_tables, normalized_rows

# Audit columns carry the load time, which differs between engines by design.
_AUDIT = ("etl_source", "etl_loaded_at")


@pytest.fixture(scope="module")
def duck_sf001(sf001):
    return duck_tables(sf001)


@pytest.mark.parametrize("name", sorted(REPORT_SQL))
def test_report_matches_sql(spark, sf001, duck_sf001, name):
    df = getattr(reports, name)(spark, sf001)
    df = df.drop(*[c for c in _AUDIT if c in df.columns])
    got = normalized_rows(df.collect())
    cur = duck_sf001.execute(report_sql(name))
    cols = [d[0] for d in cur.description]
    want_rows = cur.fetchall()
    assert [c for c in cols if c not in _AUDIT] == df.columns
    keep = [i for i, c in enumerate(cols) if c not in _AUDIT]
    want = normalized_rows([tuple(r[i] for i in keep) for r in want_rows])
    assert len(got) == len(want)
    assert got == want
