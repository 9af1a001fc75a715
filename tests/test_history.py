"""The dated dimension history against a replay pull by pull, and the as-of join."""

from __future__ import annotations

import datetime as dt
import json

import pytest
from pyspark.sql import functions as F
from callmart.plans import jobs, layers, model
from callmart.sources.feeds import read_feed

FEED_OF = {name: table for table, name in model.DIMENSION_OF_FEED.items()}


def clean(value):
    """An ID as the dimensions hold it."""
    text = value if isinstance(value, str) or value is None else json.dumps(value, separators=(",", ":"))
    return text.translate({ord(c): None for c in '[]"'}) if text and text.startswith("[") else text


def replayed(spark, feeds_dir, name):
    """The periods of one dimension by applying its feed pull by pull in plain Python."""
    rows = read_feed(spark, feeds_dir, FEED_OF[name]).select("pull_id", "page_no", "position", "page_id", "body").collect()
    docs, arrived, state, found = {}, {}, {}, []
    arrivals = sorted({r[:4]: r for r in rows}.values())
    for at, row in enumerate(arrivals):
        try:
            record = json.loads(row.body)
        except ValueError:
            record = None
        if isinstance(record, dict) and record.get("id") is not None:
            key = json.dumps(record["id"])
            docs.setdefault(key, {}).update(record)
            arrived[key] = at
        if at + 1 < len(arrivals) and arrivals[at + 1].pull_id == row.pull_id:
            continue
        latest = {}
        for k in sorted(docs, key=arrived.get):
            latest[clean(docs[k]["id"])] = docs[k]
        for entity, doc in latest.items():
            label = "UNKNOWN" if doc.get("name") is None else doc["name"].strip(" ")
            division = clean((doc.get("division") or {}).get("id")) if name in ("users", "queues") else None
            if state.get(entity) != (label, division):
                state[entity] = (label, division)
                found.append((entity, label, division, dt.datetime.fromtimestamp(row.pull_id * 120, dt.UTC).replace(tzinfo=None)))
    starts = {}
    for entity, *_, start in found:
        starts.setdefault(entity, []).append(start)
    return sorted(((*f, next((s for s in starts[f[0]] if s > f[3]), None)) for f in found), key=str)


def test_the_last_period_is_the_dimension(spark, odd):
    stored = jobs.build_dimension_history(spark, odd)
    for name, spec in model.DIMENSIONS.items():
        last = stored.where((F.col("dimension") == name) & F.col("valid_to").isNull()).select("Dim_Id", "Dim_Label")
        now = layers.dimension(spark, odd, name).select(spec.id_col, spec.label_col)
        assert sorted(last.collect()) == sorted(now.collect())
