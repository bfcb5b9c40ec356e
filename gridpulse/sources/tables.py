"""A folder of versioned Parquet tables with all-or-nothing replacement.

Plain Parquet has no MERGE and cannot overwrite a path that the same plan
reads.  Each write therefore goes to a new version folder; Spark's commit
protocol writes ``_SUCCESS`` only after every task has committed, and readers
always take the newest version that carries it.  A failed or interrupted
write leaves the previous version current, so readers never see half a table.
Versions of several tables can form one unit: all of them become current with
the unit's marker, or none does.  Old versions are kept; nothing is deleted.
"""

from __future__ import annotations

import os
import re
import time
import uuid
from collections.abc import Iterator

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

_MARKER = "_SUCCESS"
_EPOCH = re.compile(r"-epoch(\d+)$")
_UNIT = re.compile(r"-unit([0-9a-f]+)")


class TableStore:
    """Named tables below ``root``, each a series of immutable versions."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root

    # Hadoop file-system access, so ``root`` may be any URI the cluster supports.
    def _fs(self, path: str):
        jvm = self.spark.sparkContext._jvm
        jpath = jvm.org.apache.hadoop.fs.Path(path)
        return jpath, jpath.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration())

    def _versions(self, name: str) -> Iterator[str]:
        """Paths of the complete versions of ``name``, newest first."""
        jpath, fs = self._fs(os.path.join(self.root, name))
        if not fs.exists(jpath):
            return
        found = [status.getPath() for status in fs.listStatus(jpath) if status.isDirectory()]
        for child in sorted(found, key=lambda p: p.getName(), reverse=True):
            unit = _UNIT.search(child.getName())
            marks = [child.toString() + "/" + _MARKER] + ([self._unit_mark(unit[1])] if unit else [])
            if child.getName().startswith("v") and all(fs.exists(self._fs(m)[0]) for m in marks):
                yield child.toString()

    def _unit_mark(self, unit: str) -> str:
        return os.path.join(self.root, "_units", unit)

    def commit(self, unit: str) -> None:
        """Make all versions published under ``unit`` current at once."""
        mark, fs = self._fs(self._unit_mark(unit))
        fs.mkdirs(mark)

    def current_unit(self, name: str) -> str | None:
        """Unit that the current version of ``name`` was committed with."""
        found = _UNIT.search((self.current(name) or "").rsplit("/", 1)[-1])
        return found[1] if found else None

    def current(self, name: str) -> str | None:
        """Path of the newest complete version of ``name``, or None."""
        return next(self._versions(name), None)

    def read_all(self, name: str, schema: T.StructType) -> DataFrame | None:
        """The rows of all complete versions of ``name`` together, or None."""
        paths = list(self._versions(name))
        return self.spark.read.schema(schema).parquet(*paths) if paths else None

    def exists(self, name: str) -> bool:
        return self.current(name) is not None

    def read(self, name: str, schema: T.StructType | None = None) -> DataFrame | None:
        path = self.current(name)
        if path is None:
            return None
        reader = self.spark.read
        if schema is not None:
            reader = reader.schema(schema)
        return reader.parquet(path)

    def publish(self, df: DataFrame, name: str, partition_by: list[str] | None = None,
                epoch: int | None = None, unit: str | None = None) -> str:
        """Write ``df`` as the next version of ``name``; it becomes current on commit.

        With a ``unit``, that is when ``commit(unit)`` is called.

        ``epoch`` (a stream batch id) is recorded in the version name, so a
        replayed batch can see that its result is already committed.
        """
        version = f"v{time.time_ns():020d}-{uuid.uuid4().hex[:8]}"
        if unit is not None:
            version += f"-unit{unit}"
        if epoch is not None:
            version += f"-epoch{epoch:012d}"
        path = os.path.join(self.root, name, version)
        writer = df.write.mode("errorifexists")
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        writer.parquet(path)
        jpath, fs = self._fs(path)
        return fs.makeQualified(jpath).toString()

    def current_epoch(self, name: str) -> int:
        """Stream batch id recorded with the current version of ``name``, or -1."""
        path = self.current(name)
        found = _EPOCH.search(path.rsplit("/", 1)[-1]) if path else None
        return int(found.group(1)) if found else -1

    def first_epoch(self, query_id: str) -> int:
        """Epoch of a stream's batch 0: above everything stored before it first ran.

        A folder named after both records it.  ``query_id`` belongs to one stream checkpoint.
        """
        root, fs = self._fs(self.root)
        streams, _ = self._fs(os.path.join(self.root, "_streams"))
        highest = -1
        if fs.exists(streams):
            for status in fs.listStatus(streams):
                epoch, _, owner = status.getPath().getName().partition("-")
                if owner == query_id:
                    return int(epoch)
                highest = max(highest, int(epoch))
        for table in fs.listStatus(root) if fs.exists(root) else ():
            if table.isDirectory() and not table.getPath().getName().startswith("_"):
                for part in fs.listStatus(table.getPath()):
                    found = re.search(r"(?:-epoch|^e)(\d{12})", part.getPath().getName())
                    highest = max(highest, int(found[1])) if found else highest
        mark, _ = self._fs(os.path.join(self.root, "_streams", f"{highest + 1:012d}-{query_id}"))
        fs.mkdirs(mark)
        return highest + 1

    # --- append-only logs: one committed part per stream batch -------------------

    def _log_parts(self, name: str) -> dict[int, str]:
        """Committed part of each stream batch in the log ``name`` (first one wins)."""
        jpath, fs = self._fs(os.path.join(self.root, name))
        parts: dict[int, str] = {}
        if not fs.exists(jpath):
            return parts
        for status in sorted(fs.listStatus(jpath), key=lambda st: st.getPath().getName()):
            child = status.getPath()
            if not (status.isDirectory() and child.getName().startswith("e")):
                continue
            marker, _ = self._fs(child.toString() + "/" + _MARKER)
            if fs.exists(marker):
                parts.setdefault(int(child.getName()[1:13]), child.toString())
        return parts

    def append(self, df: DataFrame, name: str, epoch: int,
               cluster_by: list[str] | None = None) -> bool:
        """Add ``df`` as the part of ``name`` for stream batch ``epoch``.

        Each attempt writes its own folder; readers take one committed part per
        batch, so replaying a batch never adds its rows twice and a failed
        attempt is simply ignored.  ``cluster_by`` sorts the rows inside the
        part, so the Parquet statistics let a filter on those columns skip
        whole files and row groups.  Returns False when the part was already there.
        """
        if epoch in self._log_parts(name):
            return False
        path = os.path.join(self.root, name, f"e{epoch:012d}-{uuid.uuid4().hex[:8]}")
        if cluster_by:
            df = df.sortWithinPartitions(*cluster_by)
        df.write.mode("errorifexists").parquet(path)
        return True

    def read_log_part(self, name: str, epoch: int, schema: T.StructType) -> DataFrame | None:
        """The committed part of ``name`` for stream batch ``epoch``, or None."""
        path = self._log_parts(name).get(epoch)
        return None if path is None else self.spark.read.schema(schema).parquet(path)

    def read_log(self, name: str, schema: T.StructType) -> DataFrame:
        """All committed parts of the log ``name`` (empty when there are none).

        Filters on the columns a part was clustered by are pushed into the
        Parquet reader and skip what cannot match.
        """
        parts = sorted(self._log_parts(name).values())
        if not parts:
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).parquet(*parts)

    def create_if_absent(self, name: str, schema: T.StructType) -> str:
        """Create an empty version of ``name`` with ``schema`` unless one exists."""
        path = self.current(name)
        if path is not None:
            return path
        return self.publish(self.spark.createDataFrame([], schema), name)
