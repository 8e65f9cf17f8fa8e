"""Append-only Parquet logs: audit records and consumer acknowledgements."""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType


class AppendLog:
    """A Parquet folder that only ever grows.

    Each append is one Spark write job whose files become visible together
    when the job commits, so readers never see half an append.
    """

    def __init__(self, spark: SparkSession, path: str, schema: str) -> None:
        self.spark = spark
        self.path = path.rstrip("/")
        self.schema = schema

    @property
    def columns(self) -> list[str]:
        return [f.name for f in StructType.fromDDL(self.schema).fields]

    def read(self) -> DataFrame:
        """Everything logged so far; empty when nothing was appended yet."""
        try:
            return self.spark.read.schema(self.schema).parquet(self.path)
        except AnalysisException as error:
            text = str(error)
            if "PATH_NOT_FOUND" in text or "Path does not exist" in text:
                return self.spark.createDataFrame([], self.schema)
            raise

    def append(self, rows: DataFrame) -> None:
        rows.select(*self.columns).write.mode("append").parquet(self.path)
