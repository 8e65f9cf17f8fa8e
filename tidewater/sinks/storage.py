"""Where a control document's raw table physically lives.

Control documents name their raw table by a logical path (for example
``/mnt/lake/raw/kafka_landing``) and a catalog name (``raw.kafka_landing``).
A deployment maps the logical path onto its storage by a root prefix (a
mount point or bucket) and may keep its catalog entries in databases with a
common suffix.  The documents themselves are never rewritten.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import SparkSession

from tidewater.sinks.raw_table import RawTable, split_table_name


@dataclass(frozen=True)
class Storage:
    """Maps a control's ``raw_table_path`` and ``raw_table_name`` to physical ones.

    ``root`` is prefixed to every logical path; ``database_suffix`` is
    appended to every database name.  The default maps nothing.
    """

    root: str | None = None
    database_suffix: str | None = None

    def raw_path(self, control: dict) -> str:
        path = control["raw_table_path"]
        if not self.root:
            return path
        return f"{self.root.rstrip('/')}/{path.lstrip('/')}"

    def raw_name(self, control: dict) -> str:
        name = control["raw_table_name"]
        if not self.database_suffix:
            return name
        db, table = split_table_name(name)
        return f"{db}_{self.database_suffix}.{table}"

    def raw_table(self, spark: SparkSession, control: dict) -> RawTable:
        return RawTable(spark, self.raw_path(control), self.raw_name(control))

    def snapshot_path(self, control: dict) -> str:
        """Staging location of a control's batch: ``<raw path>_<_id>_checkpoint``."""
        return f"{self.raw_path(control).rstrip('/')}_{control['_id']}_checkpoint"
