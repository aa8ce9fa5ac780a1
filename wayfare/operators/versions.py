"""Tables that change by switching to new files, never by overwriting old ones.

Each write goes to a folder of its own.  One small manifest names, for every table, the folders
of its current rows, one per partition; a new manifest makes all changes of a job visible together.
Manifests are numbered and created only if the number is free, so of two jobs that finish at once
the later one builds on the earlier one's.  Files of earlier versions stay for running readers.
"""

from __future__ import annotations

import json
import time
from collections.abc import Callable
from dataclasses import dataclass, field
from threading import Lock

from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from wayfare.session import run_id

Parts = dict[str, str]  # partition path (empty for a table without partitions) -> folder that holds it
Codes = dict[str, dict[str, list]]  # folder of a partition -> by column, the values that occur there
NO_VALUE = "__HIVE_DEFAULT_PARTITION__"
ABANDONED = 60  # seconds after which an unfinished manifest counts as left behind by a stopped job

_WRITTEN: set[str] = set()  # folders that this process wrote
_SWITCHING = Lock()  # local file systems can't create a file for one of two threads only


class ConcurrentChange(RuntimeError):
    """Another job changed a table that this job's rows were built on; nothing was switched."""


@dataclass(frozen=True)
class Manifest:
    version: int = 0
    tables: dict[str, Parts] = field(default_factory=dict)
    codes: Codes = field(default_factory=dict)  # of tables that refer to each other

    def folders(self, table: str) -> list[str]:
        """Where the current rows of a table lie, partition by partition."""
        return [f"{folder}/{partition}" for partition, folder in self.tables.get(table, {}).items()]


def partition_path(columns: tuple[str, ...], row: T.Row) -> str:
    return "/".join(f"{c}={NO_VALUE if row[c] is None else row[c]}" for c in columns)


class VersionedFolder:
    """Reads and switches the tables below ``root``, on any file system that Spark reaches."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark, self.root = spark, root
        self._path = spark._jvm.org.apache.hadoop.fs.Path
        self._folder = self._path(f"{root}/_versions")
        self._files = self._folder.getFileSystem(spark._jsc.hadoopConfiguration())

    def current(self) -> Manifest:
        """The newest complete manifest."""
        if not self._files.exists(self._folder):
            return Manifest()
        for name in sorted((f.getPath().getName() for f in self._files.listStatus(self._folder)), reverse=True):
            stream = self._files.open(self._path(self._folder, name))
            try:
                text = self.spark._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8")
            finally:
                stream.close()
            if text.endswith("\n"):  # else its writer has not finished, or stopped midway
                content = json.loads(text)
                return Manifest(int(name), content.get("tables", content), content.get("codes", {}))
        return Manifest()

    def write(self, table: str, rows: DataFrame, partition_by: tuple[str, ...] = (), together: bool = False) -> Parts:
        """Write ``rows`` to a new folder, which no reader sees before a switch names it.

        Rows of a partition are brought together first, unless they are ``together`` already.
        """
        folder = f"{self.root}/_data/{table}/{run_id()}"
        _WRITTEN.add(folder)
        if not partition_by:
            rows.write.parquet(folder)
            return {"": folder}
        (rows if together else rows.hint("rebalance", *partition_by)).write.partitionBy(*partition_by).parquet(folder)
        written = self.spark.read.schema(rows.schema).parquet(folder).select(*partition_by).distinct().collect()
        return {partition_path(partition_by, r): folder for r in written}

    def read(self, parts: Parts, schema: T.StructType) -> DataFrame:
        """The rows that ``parts`` name."""
        folders: dict[str, list[str]] = {}
        for partition, folder in parts.items():
            folders.setdefault(folder, []).append(f"{folder}/{partition}" if partition else folder)
        found = None
        for folder, paths in folders.items():
            part = self.spark.read.schema(schema).option("basePath", folder).parquet(*paths)
            found = part if found is None else found.unionByName(part)
        return self.spark.createDataFrame([], schema) if found is None else found.select(*schema.names)

    def switch(
        self, changes: dict[str, Parts | None], built_on: Manifest | None = None, codes: Codes | None = None,
        check: Callable[[Manifest], None] = lambda new: None,
    ) -> Manifest:
        """Make all ``changes`` current at once; None removes a table.

        Rows that were derived from stored ones name the manifest they were ``built_on``: if one
        of the changed tables is different by now, the switch fails.  ``check`` sees exactly what would become
        current, whatever other jobs did meanwhile, and raises to prevent it.
        """
        while True:
            with _SWITCHING:
                number, unfinished = self._next_number()
                now = self.current()
                if unfinished and now.version < number - 1:
                    time.sleep(0.1)  # another job is writing its manifest
                    continue
                if built_on and any(now.tables.get(t) != built_on.tables.get(t) for t in changes):
                    raise ConcurrentChange(f"another job changed {sorted(changes)} meanwhile; run this one again")
                new = Manifest(number, {t: p for t, p in (now.tables | changes).items() if p is not None}, now.codes | (codes or {}))
                live = {folder for t in new.tables for folder in new.folders(t)}
                new = Manifest(number, new.tables, {f: c for f, c in new.codes.items() if f in live})
                check(new)
                try:
                    stream = self._files.create(self._path(self._folder, f"{number:012d}"), False)
                except Py4JJavaError as error:
                    if "AlreadyExists" in str(error.java_exception):
                        continue
                    raise
                stream.write(bytearray(json.dumps({"tables": new.tables, "codes": new.codes}).encode() + b"\n"))
                stream.close()
                return new

    def _next_number(self) -> tuple[int, bool]:
        """The number after the last manifest, and whether that one is so new that its job may still write it."""
        if not self._files.exists(self._folder):
            return 1, False
        last = max(self._files.listStatus(self._folder), key=lambda f: f.getPath().getName(), default=None)
        if last is None:
            return 1, False
        return 1 + int(last.getPath().getName()), time.time() - last.getModificationTime() / 1000 < ABANDONED

    def delete_unused(self, parts: list[Parts]) -> None:
        """Delete the folders of ``parts`` that this process wrote and no current table has; others stay."""
        now = self.current()
        used = {folder for table in now.tables.values() for folder in table.values()}
        for folder in ({f for p in parts for f in p.values()} & _WRITTEN) - used:
            self._files.delete(self._path(folder), True)


def without_partitions(parts: Parts, columns: tuple[str, ...], partitions: DataFrame) -> Parts:
    """``parts`` less those listed in ``partitions``, a small table of partition values."""
    gone = {partition_path(columns, r) for r in partitions.select(*[F.col(c) for c in columns]).distinct().collect()}
    return {p: folder for p, folder in parts.items() if p not in gone}
