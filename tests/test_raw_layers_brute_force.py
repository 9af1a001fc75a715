"""Raw-layer loads equal a brute-force fold of the deliveries in plain
Python: sort by arrival, drop repeated pages, and update each key's
document field by field."""

from __future__ import annotations

import json
import os
import tempfile

import pyarrow.parquet as pq
import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from callmart.operators.merge import merge_documents
from callmart.plans import jobs
from callmart.sources.feeds import FEEDS, loadable_records


def brute_force(rows, key_field):
    """{raw key text: (document, deliveries, first pull, last pull)}."""
    seen, docs = set(), {}
    for r in sorted(rows, key=lambda r: (r["pull_id"], r["page_no"], r["position"], r["page_id"])):
        if (r["page_id"], r["position"]) in seen:
            continue
        seen.add((r["page_id"], r["position"]))
        try:
            body = json.loads(r["body"], object_pairs_hook=dict)
        except ValueError:
            continue
        if not isinstance(body, dict) or body.get(key_field) is None:
            continue
        key = json.dumps(body[key_field], ensure_ascii=False, separators=(",", ":"))
        doc, n, first, _ = docs.get(key, ({}, 0, r["pull_id"], None))
        doc = {**doc, **body}
        docs[key] = (doc, n + 1, min(first, r["pull_id"]), r["pull_id"])
    return docs


@pytest.mark.parametrize("table", sorted(FEEDS))
def test_load_raw_equals_brute_force(spark, sf001, table):
    rows = pq.read_table(os.path.join(sf001, f"{table}.parquet")).to_pylist()
    want = brute_force(rows, FEEDS[table].key_field)
    got = jobs.load_raw(spark, sf001, table, out_dir=tempfile.mkdtemp(prefix="callmart-raw-")).collect()
    assert len(got) == len(want)
    for r in got:
        doc, n, first, last = want[r.raw_key]
        assert json.loads(r.payload) == doc
        assert (r.deliveries, r.first_pull_id, r.last_pull_id) == (n, first, last)


# Made-up deliveries: a few keys and fields, values that may be null or absent.
delivery = st.fixed_dictionaries(
    {"id": st.sampled_from(["a", "b", ["a"], 5, "5"])},
    optional={f: st.one_of(st.none(), st.integers(-3, 3), st.text("xyz", max_size=2)) for f in ("p", "q", "r")},
)


@settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(st.tuples(st.integers(1, 4), delivery), min_size=1, max_size=12))
def test_merge_equals_brute_force_on_random_deliveries(spark, batch):
    rows = [
        {"page_id": pull * 10, "pull_id": pull, "page_no": 1, "page_count": 1, "position": pos,
         "fetched_at": None, "body": json.dumps(body)}
        for pos, (pull, body) in enumerate(batch)
    ]
    df = spark.createDataFrame(rows, FEEDS["user_feed"].page_schema)
    got = {r.raw_key: (json.loads(r.payload), r.deliveries, r.first_pull_id, r.last_pull_id)
           for r in merge_documents(loadable_records(df, "id"), "id").collect()}
    assert got == brute_force(rows, "id")
