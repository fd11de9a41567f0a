"""Stored Parquet tables whose changes are seen whole or not at all.

A versioned table is a folder of complete snapshots, ``version-000000001`` and
so on. A new snapshot is written next to the old ones and becomes visible only
once Spark has committed it (its ``_SUCCESS`` marker exists), so a job that
reads a table and writes its successor never overwrites its own input, and an
executor or driver lost mid-write leaves the previous version intact.

A partitioned table changes in parts. Each commit writes only the partitions it
replaces, into a folder of its own, and then a manifest that names the folder of
every partition. Readers open what the latest manifest names. So a commit costs
what it touches, other partitions keep their files, and a stopped commit leaves
nothing that a reader would find.
"""

from __future__ import annotations

import json
from collections.abc import Callable, Iterable, Sequence
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

VERSION_PREFIX = "version-"


class VersionedTable:
    """A table kept as numbered, immutable Parquet snapshots under one folder."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def _fs(self):
        jvm = self.spark.sparkContext._jvm
        conf = self.spark.sparkContext._jsc.hadoopConfiguration()
        path = jvm.org.apache.hadoop.fs.Path(self.root)
        return path.getFileSystem(conf), path, jvm

    def versions(self, committed: bool = True) -> list[int]:
        """Snapshot numbers, ascending; with ``committed=False`` also those of stopped writes."""
        fs, root, jvm = self._fs()
        if not fs.exists(root):
            return []
        found = []
        for status in fs.listStatus(root):
            name = status.getPath().getName()
            if status.isDirectory() and name.startswith(VERSION_PREFIX):
                marker = jvm.org.apache.hadoop.fs.Path(status.getPath(), "_SUCCESS")
                if not committed or fs.exists(marker):
                    found.append(int(name[len(VERSION_PREFIX):]))
        return sorted(found)

    def path_of(self, version: int) -> str:
        return f"{self.root}/{VERSION_PREFIX}{version:09d}"

    def latest(self) -> int | None:
        found = self.versions()
        return found[-1] if found else None

    def read(self, version: int | None = None) -> DataFrame | None:
        """The given or the latest committed snapshot; None for an empty table."""
        version = self.latest() if version is None else version
        if version is None:
            return None
        return self.spark.read.parquet(self.path_of(version))

    def write(self, df: DataFrame, partition_by=None) -> int:
        """Commit ``df`` as the next snapshot and return its number.

        The number follows every existing folder, so what a stopped write left
        behind is passed over. The write uses error-if-exists mode, so two
        writers can never both claim the same number.
        """
        version = max(self.versions(committed=False), default=0) + 1
        writer = df.write.mode("errorifexists")
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        writer.parquet(self.path_of(version))
        return version

    def append(self, df: DataFrame, partition_by=None) -> DataFrame:
        """Commit ``df`` as the next snapshot and return that snapshot.

        Readers of earlier snapshots keep their files, so a job can be run
        again while the result of an earlier run is still in use.
        """
        return self.read(self.write(df, partition_by))


class PartitionedTable:
    """A Parquet table laid out by string columns, in which a commit replaces whole partitions.

    ``commit=7/bar_interval=1d/month=2024-03`` is the folder that commit 7 wrote
    for one partition. A partition column is one of the table's own or
    ``derived`` from them. Manifests also hold the partitions' row counts and
    whatever notes a commit is given.
    """

    def __init__(self, spark: SparkSession, root: str, schema: T.StructType, partition_by: Sequence[str], derived: dict[str, Column] | None = None):
        self.spark, self.root, self.schema, self.partition_by = spark, root.rstrip("/"), schema, list(partition_by)
        self.derived = derived or {}
        self._stored = T.StructType([*schema.fields, *[T.StructField(c, T.StringType()) for c in self.derived]])
        self._made: set[str] = set()
        jvm = spark.sparkContext._jvm
        self._path = jvm.org.apache.hadoop.fs.Path
        self._fs = self._path(self.root).getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())

    def _names(self, folder: str) -> list[str]:
        path = self._path(f"{self.root}/{folder}")
        return [status.getPath().getName() for status in self._fs.listStatus(path)] if self._fs.exists(path) else []

    def version(self) -> int:
        """The number of the latest commit; 0 if there is none."""
        return max((int(name[:-5]) for name in self._names("manifests") if name.endswith(".json") and name[0] != "_"), default=0)

    def manifest(self, version: int | None = None) -> dict:
        """``partitions``: values, folder and number of rows of each; ``notes``: those of all commits so far."""
        version = self.version() if version is None else version
        if not version:
            return {"partitions": [], "notes": []}
        lines = self.spark.sparkContext._jvm.org.apache.commons.io.IOUtils
        stream = self._fs.open(self._path(f"{self.root}/manifests/{version:09d}.json"))
        try:
            return json.loads(lines.toString(stream, "UTF-8"))
        finally:
            stream.close()

    def read(self, version: int | None = None, partitions: Iterable[tuple] | None = None) -> DataFrame:
        """The table as of a commit, or only some of its partitions."""
        wanted = None if partitions is None else set(partitions)
        folders = [p["folder"] for p in self.manifest(version)["partitions"] if wanted is None or tuple(p["values"]) in wanted]
        if not folders:
            return self.spark.createDataFrame([], self.schema)
        stored = self.spark.read.schema(self._stored).option("basePath", f"{self.root}/files").parquet(*[f"{self.root}/files/{f}" for f in folders])
        return stored.select(*self.schema.names)

    def count_partitions(self, rows: DataFrame) -> dict[tuple, int]:
        """How many of the rows belong to each partition."""
        keys = [self.derived.get(c, F.col(c)).alias(c) for c in self.partition_by]
        return {tuple(row)[:-1]: row["count"] for row in rows.groupBy(*keys).count().collect()}

    def partitions(self) -> dict[tuple, int]:
        """The number of rows of each partition."""
        return {tuple(p["values"]): p["rows"] for p in self.manifest()["partitions"]}

    def _written(self, folder: str, depth: int) -> list[str]:
        if not depth:
            return [folder]
        return [leaf for name in self._names(f"files/{folder}") if "=" in name for leaf in self._written(f"{folder}/{name}", depth - 1)]

    def replace(self, rows: DataFrame, emptied: Iterable[tuple] = (), describe: Callable[[dict[tuple, int]], dict | None] | None = None) -> int:
        """Commit ``rows`` as the new content of their partitions; returns the commit's number.

        ``emptied`` names partitions that lose their rows if ``rows`` has none for
        them. All other partitions stay as they are. ``describe`` gets the row
        counts of the written partitions, and may return a note that is
        committed with them.
        """
        before = self.manifest()
        number = max([self.version(), *(int(name.split("=")[1]) for name in self._names("files") if name.startswith("commit="))]) + 1
        folder = f"commit={number}"
        # The write fails if the folder exists, so two writers never share a number.
        laid_out = rows.select(*self.schema.names).withColumns(self.derived)
        # A partition's rows meet in few tasks, so they fill few files; adaptive execution splits the large ones.
        laid_out.hint("rebalance", *[F.col(c) for c in self.partition_by]).write.mode("errorifexists").partitionBy(*self.partition_by).parquet(f"{self.root}/files/{folder}")
        written = self._written(folder, len(self.partition_by))
        self._made.update(written)
        counts = {}
        if written:
            stored = self.spark.read.schema(self._stored).parquet(f"{self.root}/files/{folder}")
            counts = self.count_partitions(stored)
        new = []
        for leaf in written:
            values = [unquote(part.split("=", 1)[1]) for part in leaf.split("/")[1:]]
            values = [None if v == "__HIVE_DEFAULT_PARTITION__" else v for v in values]
            new.append({"values": values, "folder": leaf, "rows": counts[tuple(values)]})
        gone = {tuple(p["values"]) for p in new} | set(emptied)
        kept = [p for p in before["partitions"] if tuple(p["values"]) not in gone]
        note = describe(counts) if describe else None
        self._publish(number, {"partitions": kept + new, "notes": before["notes"] + ([note] if note else [])})
        return number

    def _publish(self, number: int, manifest: dict) -> None:
        draft, final = (self._path(f"{self.root}/manifests/{mark}{number:09d}.json") for mark in ("_", ""))
        stream = self._fs.create(draft, True)
        stream.write(json.dumps(manifest).encode())
        stream.close()
        if self._fs.exists(final) or not self._fs.rename(draft, final):
            raise FileExistsError(f"commit {number} of {self.root} exists already")

    def replaced(self) -> list[str]:
        """Folders that no reader of the latest commit opens, also those of stopped commits."""
        used = {p["folder"] for p in self.manifest()["partitions"]}
        depth = len(self.partition_by)
        return sorted(leaf for name in self._names("files") if "=" in name for leaf in self._written(name, depth) if leaf not in used)

    def remove_replaced(self) -> int:
        """Delete the replaced folders that this object wrote; those of earlier runs are left for whoever runs the table."""
        unused = self._made - {p["folder"] for p in self.manifest()["partitions"]}
        for folder in unused:
            self._fs.delete(self._path(f"{self.root}/files/{folder}"), True)
        self._made -= unused
        return len(unused)
