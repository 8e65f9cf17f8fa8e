"""The control table: one document per (topic, product group), versioned."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.operators import control as ctl
from tidewater.schemas import CONTROL_COLUMNS, CONTROL_DDL
from tidewater.sinks.versioned import VersionedTable


class ControlStore:
    """Control documents kept as a :class:`VersionedTable`.

    Every change publishes a new version, so a failed write keeps the
    previous documents.  The table holds one small row per topic and group.
    """

    def __init__(self, spark: SparkSession, root: str) -> None:
        self.spark = spark
        self.table = VersionedTable(spark, root, CONTROL_DDL)

    def read(self) -> DataFrame:
        return self.table.read()

    def lookup(self, topic: str, group: str, with_problems: bool = False) -> dict:
        """The single document of ``topic`` and ``group``; error if none or several."""
        return ctl.lookup_control(self.read(), topic, group, with_problems)

    def row(self, control_id: str) -> DataFrame:
        return self.read().where(F.col("_id") == F.lit(control_id))

    def frame(self, document: dict) -> DataFrame:
        """A looked-up document as a one-row DataFrame (no second read)."""
        return self.spark.createDataFrame(
            [tuple(document.get(c) for c in CONTROL_COLUMNS)], CONTROL_DDL
        )

    @staticmethod
    def _whole(documents: DataFrame) -> DataFrame:
        """One row per topic and group, so a single file rather than one per shuffle partition."""
        return documents.select(*CONTROL_COLUMNS).coalesce(1)

    def save(self, documents: DataFrame) -> int:
        """Publish ``documents`` as the whole control table."""
        return self.table.write(self._whole(documents))

    def change(self, edit: Callable[[DataFrame], DataFrame]) -> int:
        """Publish ``edit(current documents)``.

        Jobs that change different documents at the same time all succeed: the
        slower one's edit is applied again to the newer documents.
        """
        return self.table.update(lambda current: self._whole(edit(current)))

    def replace(self, documents: DataFrame) -> int:
        """Replace whole documents by ``_id`` and insert new ones."""
        documents = documents.select(*CONTROL_COLUMNS)
        return self.change(lambda current: ctl.replace_by_id(current, documents))

    def merge(self, updates: DataFrame) -> int:
        """Overwrite only the fields ``updates`` carries for each ``_id``."""
        return self.change(lambda current: ctl.merge_fields(current, updates))
