"""Small landed feed tables written by the tests themselves."""

from __future__ import annotations

import datetime as dt
import json
import os
import tempfile

from pyspark.sql import SparkSession

from callmart.sources.feeds import FEEDS

_T0 = dt.datetime(2025, 1, 6, 0, 0, 0)


def feed_rows(records, pull_id=1, page_id=1, lookup=False):
    """Rows of one landed page: each record is a dict (dumped as JSON) or a
    raw string body kept as given."""
    rows = []
    for pos, rec in enumerate(records):
        body = rec if isinstance(rec, str) else json.dumps(rec, ensure_ascii=False)
        row = {
            "page_id": page_id, "pull_id": pull_id, "page_no": 1, "position": pos,
            "fetched_at": _T0 + dt.timedelta(minutes=2 * pull_id), "body": body,
        }
        if lookup:
            row["page_count"] = 1
        else:
            row.update({"pull_start": "x", "pull_end": "y", "next_page": None})
        rows.append(row)
    return rows


def write_feeds(spark: SparkSession, tables: dict[str, list[dict]]) -> str:
    """Write each named feed's rows (possibly none) as `<dir>/<feed>.parquet`
    and return the folder; feeds not given are written empty."""
    out = tempfile.mkdtemp(prefix="callmart-feeds-")
    for name, feed in FEEDS.items():
        rows = tables.get(name, [])
        df = spark.createDataFrame(rows, feed.page_schema) if rows else spark.createDataFrame([], feed.page_schema)
        df.select(*[c.split()[0] for c in feed.page_schema.split(", ")]).coalesce(1).write.parquet(
            os.path.join(out, f"{name}.parquet")
        )
    return out
