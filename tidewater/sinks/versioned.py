"""Whole-table replacement on plain Parquet without losing the old table.

Overwriting a Parquet folder that the same job reads fails and empties it,
and an overwrite that dies half way loses the old rows.  A
:class:`VersionedTable` therefore writes each new state to a fresh folder
``<root>/v=<n>-<unique>`` and only then creates the file
``<root>/_versions/<n>``, which names that folder.  Readers take the highest
version, so a failed write leaves the previous state current.  A version file
can be created only once: of two writers that start from the same state one
succeeds, and the other is told so and can apply its change to the new state.
"""

from __future__ import annotations

import random
import threading
import time
import uuid
from collections.abc import Callable

from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

#: File systems other than HDFS test and create a file in two steps.
_PUBLISHING = threading.Lock()
#: Age at which a version file without content counts as left by a dead writer.
_ABANDONED_SECONDS = 60


class VersionConflict(RuntimeError):
    """Another writer published the version that this write was to become."""


class VersionLog:
    """The published versions below ``root``: a number and a text that says where its rows are."""

    def __init__(self, spark: SparkSession, root: str) -> None:
        self.spark = spark
        self.root = root.rstrip("/")

    def _hadoop(self, path: str) -> tuple:
        """Hadoop's file system and path object of ``path``."""
        found = self.spark._jvm.org.apache.hadoop.fs.Path(path)
        return found.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration()), found

    def latest(self) -> tuple[int, str] | None:
        """The latest published version and its text."""
        files, log = self._hadoop(f"{self.root}/_versions")
        if not files.exists(log):
            return None
        entries = [e.getPath() for e in files.listStatus(log) if e.getLen() > 0]
        if not entries:
            return None
        latest = max(entries, key=lambda path: int(path.getName()))
        stream = files.open(latest)
        try:
            text = self.spark._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8")
        finally:
            stream.close()
        return int(latest.getName()), text

    def publish(self, version: int, text: str) -> None:
        """Create the version's file, or raise if it is there already."""
        files, entry = self._hadoop(f"{self.root}/_versions/{version}")
        with _PUBLISHING:
            abandoned = False
            if files.exists(entry):
                status = files.getFileStatus(entry)
                age = time.time() - status.getModificationTime() / 1000
                abandoned = status.getLen() == 0 and age > _ABANDONED_SECONDS
            try:
                stream = files.create(entry, abandoned)
            except Py4JJavaError as error:
                if "AlreadyExists" not in error.java_exception.getClass().getName():
                    raise
                message = f"{self.root}: version {version} was published by another writer"
                raise VersionConflict(message) from error
            try:
                stream.write(bytearray(text.encode()))
            finally:
                stream.close()

class VersionedTable:
    """A Parquet table whose every update is a new, atomically published version."""

    def __init__(self, spark: SparkSession, root: str, schema: str | None = None) -> None:
        self.spark = spark
        self.root = root.rstrip("/")
        self.schema = schema
        self._log = VersionLog(spark, root)
        self._read_version: int | None = None

    def _current(self) -> tuple[int, str] | None:
        """(version, folder) of the latest published version."""
        latest = self._log.latest()
        return latest and (latest[0], f"{self.root}/{latest[1]}")

    def current_version(self) -> int | None:
        """Highest committed version, or None when the table was never written."""
        current = self._current()
        return None if current is None else current[0]

    def exists(self) -> bool:
        return self.current_version() is not None

    def _at(self, folder: str) -> DataFrame:
        reader = self.spark.read
        if self.schema:
            reader = reader.schema(self.schema)
        return reader.parquet(folder)

    def read(self) -> DataFrame:
        """The current state; an error if the table does not exist."""
        current = self._current()
        if current is None:
            raise FileNotFoundError(f"no committed version under {self.root}")
        self._read_version, folder = current
        return self._at(folder)

    def write(self, rows: DataFrame) -> int:
        """Publish ``rows`` as the new state; returns the new version number.

        The new version follows the one this object last read: if another
        writer published meanwhile, this raises :class:`VersionConflict`
        instead of hiding that writer's rows.
        """
        base = self._read_version if self._read_version is not None else self.current_version()
        self._read_version = self._write_after(rows, base or 0)
        return self._read_version

    def update(self, change: Callable[[DataFrame], DataFrame], attempts: int = 20) -> int:
        """Publish ``change(current rows)``; returns the new version number.

        When another writer is faster, the change is applied again to what
        that writer published, so neither is lost.
        """
        for attempt in range(1, attempts + 1):
            current = self._current()
            if current is None:
                raise FileNotFoundError(f"no committed version under {self.root}")
            try:
                return self._write_after(change(self._at(current[1])), current[0])
            except VersionConflict:
                if attempt == attempts:
                    raise
                time.sleep(random.uniform(0, 0.1 * attempt))
        raise ValueError("attempts must be positive")

    def append(self, rows: DataFrame) -> int:
        """Add rows to the current state in place (insert-only changes).

        An append only adds files and commits them at the end of the job, so
        a failed append leaves the current rows as they were.
        """
        current = self._current()
        if current is None:
            return self.write(rows)
        rows.select(*(self.schema_columns() or rows.columns)).write.mode("append").parquet(
            current[1]
        )
        return current[0]

    def schema_columns(self) -> list[str] | None:
        if not self.schema:
            return None
        return [f.name for f in StructType.fromDDL(self.schema).fields]

    def _write_after(self, rows: DataFrame, base: int) -> int:
        version = base + 1
        folder = f"v={version}-{uuid.uuid4().hex[:12]}"
        rows.select(*(self.schema_columns() or rows.columns)).write.mode("errorifexists").parquet(
            f"{self.root}/{folder}"
        )
        self._log.publish(version, folder)
        return version
