"""Versions of stored tables: the latest committed one counts."""

from __future__ import annotations

from callmart.sources.store import TableStore, stored_part


def test_versions(spark, tmp_path):
    store = TableStore(spark, str(tmp_path))
    assert store.read("t") is None and store.latest_version("t") is None and store.next_version() == 1
    assert store.write("t", spark.range(1), 1) and store.write("t", spark.range(3), 3)
    assert not store.write("t", spark.range(9), 3)
    (tmp_path / "t" / "v000000004_abc").mkdir()  # an attempt that was never committed
    assert store.versions("t") == [1, 3] and store.next_version() == 4
    assert [store.has_version("t", v) for v in (1, 2, 3, 4)] == [True, False, True, False]
    assert store.read("t").count() == 3 and store.read("t", before=3).count() == 1
    assert store.read("t", version=1).count() == 1 and store.read("t", version=2) is None


def test_parts_are_replaced_one_by_one(spark, tmp_path):
    store = TableStore(spark, str(tmp_path))
    rows = lambda *pairs: spark.createDataFrame(list(pairs), "n int, day string")
    read = lambda **which: sorted((r.n, r.part) for r in store.read("t", **which).select("n", stored_part().alias("part")).collect())
    store.write("t", rows(), 1, part="day")
    assert read() == [] and store.read("t").columns == ["n"]
    store.write("t", rows((1, "a"), (2, "a"), (3, "b")), 2, part="day")
    store.write("t", rows((4, "b"), (5, "c")), 3, part="day", replaced={"a", "b", "c"})  # nothing is left of a
    assert read() == [(4, "b"), (5, "c")] and read(before=3) == [(1, "a"), (2, "a"), (3, "b")]
    assert read(parts={"c", "other"}) == [(5, "c")] and read(parts=()) == []
    store.write("t", rows(), 4, part="day", replaced=())
    assert store.latest_version("t") == 4 and read() == [(4, "b"), (5, "c")]
    store.write("t", rows((9, "d")), 5, part="day")
    assert read() == [(9, "d")]


def test_rows_are_written_by_part_without_another_shuffle(spark, tmp_path):
    store = TableStore(spark, str(tmp_path))
    # Both tasks have rows of both parts, and write them where they are.
    rows = spark.range(0, 8, numPartitions=2).selectExpr("id", "if(id % 2 = 0, 'even', 'odd') AS kind")
    store.write("t", rows, 1, part="kind")
    files = [f.name for kind in ("even", "odd") for f in tmp_path.glob(f"t/*/part={kind}/part-*.parquet")]
    assert len(files) == 4 and all(name.endswith(".zstd.parquet") for name in files)
    assert store.read("t").count() == 8
