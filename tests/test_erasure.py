"""Erasing the names and addresses of agents who have left."""

from __future__ import annotations

import glob
import os

import pyarrow.parquet as pq
from feeds import feed_rows, write_feeds
from pyspark.sql import functions as F

from callmart.plans import erasure, jobs, layers, pipeline
from callmart.sources import store as stores
from callmart.sources.feeds import read_feed
from callmart.sources.store import TableStore


def stored_text(folder):
    """Everything that any file below a folder holds, as text."""
    files = glob.glob(f"{folder}/**/*.parquet", recursive=True)
    return "\n".join(str(pq.ParquetFile(f).read().to_pylist()) for f in files)


def user(key, name):
    return {"id": key, "name": name, "email": f"{name}@made-up.example", "division": {"id": "d1"}}


def test_no_file_keeps_an_erased_name(spark, tmp_path):
    first = [user("u1", "Stays"), user(["u2"], "Leaves"), user("u2", "Leavesalso"), '{"id": "u9", "name": "Unreadable']
    pages = feed_rows(first, 1, 1, lookup=True) + feed_rows([user("u1", "Stays")], 2, 2, lookup=True)
    out = str(tmp_path / "tables")
    feeds_dir = write_feeds(spark, {"user_feed": pages})
    got = sorted(map(tuple, jobs.erase_departed_agents(spark, feeds_dir, out).collect()))
    assert got == [("u1", "Stays", "stays@made-up.example", "d1", 0), ("u2", "UNKNOWN", "UNKNOWN", "d1", 1)]
    kept = stored_text(out)
    assert "Stays" in kept and "u2" in kept and "Leaves" not in kept and "leaves" not in kept.lower() and "Unreadable" not in kept

    files = sorted(glob.glob(f"{out}/**/*.parquet", recursive=True))
    assert sorted(map(tuple, jobs.erase_departed_agents(spark, feeds_dir, out).collect())) == got
    assert sorted(glob.glob(f"{out}/**/*.parquet", recursive=True)) == files

    # The dimension rebuilt from the raw layer is the same.
    store = TableStore(spark, out)
    pipeline.rebuild_curated(spark, store)
    assert sorted(map(tuple, erasure.agents_after_erasure(store, 2).collect())) == got

    # A later delivery brings its own values back.
    back = write_feeds(spark, {"user_feed": feed_rows([user("u2", "Back"), user("u1", "Stays")], 3, 3, lookup=True)})
    assert {r.User_Id: (r.User_Name, r.has_left) for r in jobs.erase_departed_agents(spark, back, out).collect()} == {
        "u1": ("Stays", 0), "u2": ("Back", 0)
    }


def test_versions_of_other_runs_are_named_not_deleted(spark, tmp_path, monkeypatch):
    feeds_dir = write_feeds(spark, {"user_feed": feed_rows([user("u1", "Leaves")], 1, 1, lookup=True)})
    pipeline.build_curated(spark, feeds_dir, "dim_users", str(tmp_path))
    monkeypatch.setattr(stores, "_MADE", set())
    left = erasure.erase_departed(TableStore(spark, str(tmp_path)), 2)
    assert len(left) == 2 and all(os.path.isdir(path) for path in left)


def test_equals_the_dimension_for_all_who_stay(spark, odd):
    got = {r.User_Id: r for r in jobs.erase_departed_agents(spark, odd).collect()}
    users = layers.dimension(spark, odd, "users").collect()
    rows = read_feed(spark, odd, "user_feed")
    latest = rows.where(F.col("pull_id") == rows.agg(F.max("pull_id")).first()[0])
    text = F.regexp_replace(F.get_json_object("body", "$.id"), r'[\[\]"]', "")
    present = {r[0] for r in latest.select(text).collect()}
    assert len(got) == len(users)
    for u in users:
        want = (u.User_Name, u.User_Email, 0) if u.User_Id in present else ("UNKNOWN", "UNKNOWN", 1)
        assert (got[u.User_Id].User_Name, got[u.User_Id].User_Email, got[u.User_Id].has_left) == want
        assert got[u.User_Id].Division_Id == u.Division_Id
