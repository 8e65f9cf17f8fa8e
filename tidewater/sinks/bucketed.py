"""Tables that change by key, without rewriting what a change doesn't touch.

Rows lie in buckets by a hash of their key.  A change writes the buckets that
hold its keys to a new folder and then publishes a version that names, for
every bucket, the folders its rows are in.  Readers see the old version until
then, and a failed write leaves it current.
"""

from __future__ import annotations

import json
import random
import time
import uuid
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tidewater.sinks.versioned import VersionConflict, VersionLog


class BucketedTable:
    """A Parquet table at ``root`` whose rows are found by the columns ``key``.

    ``buckets`` holds for a new table; an existing one keeps its own number.
    Choose it so that a bucket fits one task.
    """

    def __init__(self, spark: SparkSession, root: str, schema: str, key: Sequence[str], buckets: int = 64) -> None:
        self.spark = spark
        self.root = root.rstrip("/")
        self.schema = schema
        self.key = list(key)
        self.buckets = buckets
        self._log = VersionLog(spark, root)

    def _state(self) -> tuple[int, dict]:
        """The current version and its buckets; 0 and none for a table never written."""
        latest = self._log.latest()
        if latest is None:
            return 0, {"buckets": self.buckets, "mark": None, "folders": {}}
        return latest[0], json.loads(latest[1])

    def _rows(self, folders: dict[str, list[str]]) -> DataFrame:
        paths = [f"{self.root}/{folder}/bucket={bucket}" for bucket, own in folders.items() for folder in own]
        if not paths:
            return self.spark.createDataFrame([], self.schema)
        return self.spark.read.schema(self.schema).parquet(*paths)

    def _bucket(self, state: dict) -> Column:
        return F.pmod(F.xxhash64(*self.key), F.lit(state["buckets"])).cast("int")

    def _write(self, rows: DataFrame, state: dict) -> dict[str, list[str]]:
        """Write ``rows`` to a new folder; returns the buckets that got any."""
        folder, written = f"rows-{uuid.uuid4().hex[:12]}", Observation("buckets")
        names = [field.name for field in StructType.fromDDL(self.schema).fields]
        (
            rows.select(*names, self._bucket(state).alias("bucket"))
            .repartition("bucket")
            .observe(written, F.collect_set("bucket").alias("filled"))
            .write.partitionBy("bucket")
            .parquet(f"{self.root}/{folder}")
        )
        return {str(bucket): [folder] for bucket in written.get["filled"]}

    def read(self) -> DataFrame:
        """The current rows."""
        return self._rows(self._state()[1]["folders"])

    def mark(self) -> int | None:
        """The ``mark`` of the latest change that had one."""
        return self._state()[1]["mark"]

    def write(self, rows: DataFrame) -> None:
        """Make ``rows`` the whole table."""
        version, state = self._state()
        self._log.publish(version + 1, json.dumps(state | {"folders": self._write(rows, state)}))

    def add(self, rows: DataFrame) -> None:
        """Add rows with new keys; no stored row is read or rewritten."""

        def added(state: dict) -> dict:
            new = self._write(rows, state)
            return {b: state["folders"].get(b, []) + new.get(b, []) for b in state["folders"].keys() | new.keys()}

        self._publish(added, None)

    def change(self, keys: DataFrame, edit: Callable[[DataFrame], DataFrame], mark: int | None = None) -> None:
        """Replace the rows in the buckets of ``keys`` with ``edit`` of these rows.

        ``edit`` may get rows with other keys, which it must return as they
        are.  ``mark`` is published together with the change, so that a job
        which is run again can tell that it was done.
        """

        def edited(state: dict) -> dict:
            found = keys.select(self._bucket(state).alias("bucket")).distinct().collect()
            touched = {str(row["bucket"]) for row in found}
            old = {bucket: own for bucket, own in state["folders"].items() if bucket in touched}
            new = self._write(edit(self._rows(old)), state)
            if new.keys() - touched:
                raise ValueError("a change returned rows whose keys it did not name")
            return {b: own for b, own in state["folders"].items() if b not in touched} | new

        self._publish(edited, mark)

    def _publish(self, folders: Callable[[dict], dict], mark: int | None, attempts: int = 20) -> None:
        """Publish what ``folders`` makes of the current state, again if another writer was faster."""
        for attempt in range(1, attempts + 1):
            version, state = self._state()
            text = json.dumps(state | {"folders": folders(state), "mark": state["mark"] if mark is None else mark})
            try:
                self._log.publish(version + 1, text)
                return
            except VersionConflict:
                if attempt == attempts:
                    raise
                time.sleep(random.uniform(0, 0.1 * attempt))
