"""Partitioned Parquet tables whose changes become visible all at once.

New partition folders are written beside the old ones, below
``<table>/load=<id>/``. A small numbered pointer file names the folder that
holds each partition of each table; writing the next pointer file is the last
step of a load. A load that stops earlier leaves every table as it was, and
its folders are never read. Earlier pointer files stay, so an earlier state can
be read as long as its folders exist.
"""

from __future__ import annotations

import json
import uuid
from dataclasses import dataclass, field, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

_POINTERS = "pointers"


class SmallFiles:
    """Small text files below one folder, through Spark's own file systems."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark, self.folder = spark, folder
        self._jvm = spark.sparkContext._jvm
        self._fs = self._path().getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())

    def _path(self, *parts: str):
        return self._jvm.org.apache.hadoop.fs.Path("/".join([self.folder, *parts]))

    def names(self) -> list[str]:
        """File names in order; none if the folder is absent."""
        if not self._fs.exists(self._path()):
            return []
        return sorted(status.getPath().getName() for status in self._fs.listStatus(self._path()))

    def read(self, name: str) -> str:
        stream = self._fs.open(self._path(name))
        try:
            return self._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8")
        finally:
            stream.close()

    def create(self, name: str, text: str) -> None:
        """Write a new file; it appears under its name only when complete."""
        draft = self._path(f".{name}-{uuid.uuid4().hex}")
        stream = self._fs.create(draft, False)
        stream.write(bytearray(text, "utf-8"))
        stream.close()
        if self._fs.exists(self._path(name)) or not self._fs.rename(draft, self._path(name)):
            raise RuntimeError(f"{self.folder}/{name} exists: another writer was faster")


@dataclass(frozen=True)
class TableSpec:
    """A table's schema, in which the last column is its partition."""

    name: str
    schema: T.StructType

    @property
    def partition(self) -> str:
        return self.schema.fieldNames()[-1]


@dataclass(frozen=True)
class State:
    """The load that holds each partition of each table, and the partitions each load wrote.

    ``exported`` is the version that a complete export of the tables shows.
    """

    version: int = 0
    exported: int | None = None
    current: dict[str, dict[str, str]] = field(default_factory=dict)
    written: dict[str, list[str]] = field(default_factory=dict)


@dataclass(frozen=True)
class Staged:
    """Partition folders written but not yet part of their table."""

    table: str
    load: str
    partitions: list[str]


class VersionedTables:
    """The tables below ``root``, at their newest or at a given version."""

    def __init__(self, spark: SparkSession, root: str, version: int | None = None):
        self.spark, self.root, self.version = spark, root, version
        self._pointers = SmallFiles(spark, f"{root}/{_POINTERS}")

    def at(self, version: int) -> "VersionedTables":
        return VersionedTables(self.spark, self.root, version)

    def state(self) -> State:
        """What the newest pointer file, or that of this version, says."""
        names = self._pointers.names()
        if self.version is not None:
            names = [name for name in names if name == _file_name(self.version)]
            if not names and self.version:
                raise FileNotFoundError(f"{self.root} has no version {self.version}")
        names = [name for name in names if not name.startswith(".")]
        return State(**json.loads(self._pointers.read(names[-1]))) if names else State()

    def read(self, table: TableSpec) -> DataFrame:
        """The table's rows. Filters on the partition column prune its folders.

        A load's folder is listed as one while all its partitions are current,
        otherwise by partition.
        """
        state, folder = self.state(), f"{self.root}/{table.name}"
        by_load: dict[str, list[str]] = {}
        for value, load in state.current.get(table.name, {}).items():
            by_load.setdefault(load, []).append(value)
        paths = []
        for load, values in by_load.items():
            whole = len(values) == len(state.written[load])
            paths += [f"{folder}/load={load}"] if whole else [
                f"{folder}/load={load}/{table.partition}={value}" for value in values
            ]
        if not paths:
            return self.spark.createDataFrame([], table.schema)
        rows = self.spark.read.schema(table.schema).option("basePath", folder).parquet(*paths)
        return rows.select(*table.schema.fieldNames())

    def stage(self, table: TableSpec, rows: DataFrame, partitions: list | None = None) -> Staged:
        """Write the new content of some partitions beside the old.

        ``partitions`` are the values in ``rows``; without it, they are read
        from the written folders.
        """
        load = uuid.uuid4().hex[:16]
        path = f"{self.root}/{table.name}/load={load}"
        rows.select(*table.schema.fieldNames()).write.partitionBy(table.partition).parquet(path)
        if partitions is None:
            prefix = f"{table.partition}="
            names = SmallFiles(self.spark, path).names()
            partitions = [name.removeprefix(prefix) for name in names if name.startswith(prefix)]
        return Staged(table.name, load, [str(value) for value in partitions])

    def commit(self, *staged: Staged) -> int:
        """Make all staged partitions current in one step; returns the new version.

        With nothing staged, the version stays.
        """
        before = self.state()
        changes = [change for change in staged if change.partitions]
        if not changes:
            return before.version
        current = {name: dict(partitions) for name, partitions in before.current.items()}
        written = dict(before.written)
        for change in changes:
            current.setdefault(change.table, {}).update(dict.fromkeys(change.partitions, change.load))
            written[change.load] = change.partitions
        used = {load for partitions in current.values() for load in partitions.values()}
        return self._switch(before, current=current, written={load: x for load, x in written.items() if load in used})

    def _switch(self, before: State, **changes) -> int:
        after = replace(before, version=before.version + 1, **changes)
        self._pointers.create(_file_name(after.version), json.dumps(vars(after)))
        return after.version

    def create(self) -> None:
        """Begin with empty tables, unless there are some."""
        if not self.state().version:
            self._switch(State())

    def mark_exported(self, version: int | None) -> None:
        """Record that the export shows ``version``, or that there is no complete one."""
        before = self.state()
        if before.exported != version:
            self._switch(before, exported=version)

    def changed_partitions(self, table: TableSpec, since: "VersionedTables") -> list[str]:
        """Partitions that hold another load now than they did in ``since``."""
        before = since.state().current.get(table.name, {})
        return sorted(v for v, load in self.state().current.get(table.name, {}).items() if before.get(v) != load)


def _file_name(version: int) -> str:
    return f"{version:012d}.json"

