"""Versioned Parquet tables in a folder.

Plain Parquet cannot be updated in place, and a plan must never overwrite a
path it is reading. Each write therefore creates a new version folder,
`<root>/<table>/v<version>_<attempt>`, committed by Spark's `_SUCCESS`
marker; readers take the highest committed version. A write for a version
that is already committed is skipped, which makes redoing a batch (after a
failure between two table writes, or a replayed micro-batch) harmless.

A large table may be written in parts, one folder `part=<name>` each. A later version
then only holds the parts that it replaces, and readers take each part from the latest
version that has it, so a batch leaves the files of all other parts as they are.

Nothing is ever overwritten: an interrupted attempt leaves a folder without
`_SUCCESS`, which readers ignore. Only `drop_earlier` deletes, and only versions
that this process has written. On a catalog that supports row-level merges
(`DataFrame.mergeInto`) the same upserts can target it instead.
"""

from __future__ import annotations

import re
import uuid
from collections.abc import Collection, Iterator

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from callmart.session import use_model_settings

_VERSION_DIR = re.compile(r"^v(\d{9})_[0-9a-f]+(_parts)?$")
# A part without rows in every whole version, so that readers always find the schema.
_SCHEMA_PART = "part=schema"
# Documents repeat names and IDs, which take less than half the room this way.
_CODEC = "zstd"
# Version folders that this process has made.
_MADE: set[str] = set()


def stored_part() -> Column:
    """The part that a row was read from; for frames straight from `TableStore.read`."""
    return F.regexp_extract("_metadata.file_path", "/part=([^/]*)/", 1)


class TableStore:
    """Versioned tables under one root folder on any Hadoop-compatible
    file system (local, HDFS, object stores)."""

    def __init__(self, spark: SparkSession, root: str):
        use_model_settings(spark)
        self.spark = spark
        self.root = root.rstrip("/")

    # -- file-system helpers -------------------------------------------------

    def _fs_path(self, path: str):
        jvm = self.spark.sparkContext._jvm
        p = jvm.org.apache.hadoop.fs.Path(path)
        fs = p.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration())
        return fs, p

    def _committed(self, table: str, before: int | None = None) -> Iterator[tuple[int, str]]:
        """Committed versions (below `before`) and their folders, latest first. Markers
        are looked up only as far as the caller reads on."""
        fs, base = self._fs_path(f"{self.root}/{table}")
        if not fs.exists(base):
            return
        names = [status.getPath().getName() for status in fs.listStatus(base)]
        found = sorted(((int(m.group(1)), m.group(0)) for m in map(_VERSION_DIR.match, names) if m), reverse=True)
        for version, name in found:
            path = f"{self.root}/{table}/{name}"
            if (before is None or version < before) and fs.exists(self._fs_path(f"{path}/_SUCCESS")[1]):
                yield version, path

    # -- public API ------------------------------------------------------------

    def versions(self, table: str) -> list[int]:
        """Committed versions of a table, ascending."""
        return sorted({v for v, _ in self._committed(table)})

    def latest_version(self, table: str, before: int | None = None) -> int | None:
        return next((v for v, _ in self._committed(table, before)), None)

    def has_version(self, table: str, version: int) -> bool:
        return self.latest_version(table, before=version + 1) == version

    def _folders(self, table: str, before: int | None, parts: Collection[str] | None) -> list[str]:
        """The folders that make up the latest version (below `before`), of some parts only
        if these are named."""
        found: dict[str, str] = {}
        for _, path in self._committed(table, before):
            fs, folder = self._fs_path(path)
            names = [n for n in (status.getPath().getName() for status in fs.listStatus(folder)) if n.startswith("part=")]
            whole = not path.endswith("_parts")
            if whole and not names:
                return [path]
            for name in names:
                found.setdefault(name, f"{path}/{name}")
            if whole:
                break
        wanted = None if parts is None else {_SCHEMA_PART, *(f"part={p}" for p in parts)}
        return [path for name, path in found.items() if wanted is None or name in wanted]

    def parts(self, table: str) -> set[str]:
        """Names of the parts that the latest version of a table has."""
        names = {path.rsplit("/", 1)[1] for path in self._folders(table, None, None)}
        return {n.removeprefix("part=") for n in names if n.startswith("part=") and n != _SCHEMA_PART}

    def read(
        self, table: str, version: int | None = None, before: int | None = None, parts: Collection[str] | None = None
    ) -> DataFrame | None:
        """A committed version (the latest, or the latest below `before`, by
        default), or some `parts` of it; None when the table has none."""
        before = before if version is None else version + 1
        latest = self.latest_version(table, before)
        if latest is None or version not in (None, latest):
            return None
        return self.spark.read.parquet(*self._folders(table, before, parts))

    def write(self, table: str, df: DataFrame, version: int, part: str | None = None, replaced: Collection[str] | None = None) -> bool:
        """Write `df` as `version` unless that version is already committed.
        Returns True when a new version was written.

        With `part`, the rows are stored in one part for each value of that column, which
        is then left out. With `replaced`, `df` holds all rows of the parts so named, and all
        other parts stay as they are.
        """
        if self.has_version(table, version):
            return False
        path = f"{self.root}/{table}/v{version:09d}_{uuid.uuid4().hex[:12]}" + ("" if replaced is None else "_parts")
        _MADE.add(path)
        if part is None:
            df.write.mode("errorifexists").parquet(path, compression=_CODEC)
            return True
        # These exist before the version is committed: a replaced part may have no rows left.
        if replaced is None:
            df.drop(part).limit(0).write.parquet(f"{path}/{_SCHEMA_PART}")
        for name in replaced or ():
            fs, folder = self._fs_path(f"{path}/part={name}")
            fs.mkdirs(folder)
        # Each task adds a file to every part that it has rows of. Bringing the rows of a part
        # together first would shuffle the whole table once more.
        df.withColumnRenamed(part, "part").write.mode("append").partitionBy("part").parquet(path, compression=_CODEC)
        return True

    def drop_earlier(self, table: str) -> list[str]:
        """Delete what this process has written of a table before its latest version,
        unfinished attempts too. Returns the folders of earlier versions by others."""
        fs, base = self._fs_path(f"{self.root}/{table}")
        latest = next(self._committed(table), None)
        if latest is None:
            return []
        names = [status.getPath().getName() for status in fs.listStatus(base)]
        earlier = [f"{self.root}/{table}/{n}" for n in names if _VERSION_DIR.match(n) and n[:10] <= latest[1].rsplit("/", 1)[1][:10]]
        earlier = [path for path in earlier if path != latest[1]]
        for path in _MADE.intersection(earlier):
            fs.delete(self._fs_path(path)[1], True)
            _MADE.discard(path)
        return [path for path in earlier if fs.exists(self._fs_path(path)[1])]

    def next_version(self) -> int:
        """One more than the highest version of any table in the store."""
        fs, base = self._fs_path(self.root)
        if not fs.exists(base):
            return 1
        top = 0
        for status in fs.listStatus(base):
            if status.isDirectory():
                top = max(top, self.latest_version(status.getPath().getName()) or 0)
        return top + 1
