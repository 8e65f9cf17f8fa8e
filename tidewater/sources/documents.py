"""Document collection reads.

Collections live either in a document database (Spark's ``mongodb`` source,
which infers nested fields and lists) or as a Parquet/JSON export.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from tidewater.schemas import DOCUMENT_DDL


def document_scan(
    spark: SparkSession,
    path: str | None = None,
    *,
    fmt: str = "parquet",
    schema: str | None = DOCUMENT_DDL,
    connection_uri: str | None = None,
    database: str | None = None,
    collection: str | None = None,
    options: Mapping[str, str] | None = None,
) -> DataFrame:
    """Read a whole collection with its nested fields and lists.

    With ``connection_uri`` the database source is used; otherwise ``path``
    is read in ``fmt`` (``parquet`` or ``json``).  ``schema=None`` infers
    the schema instead of declaring it.
    """
    if connection_uri:
        reader = (
            spark.read.format("mongodb")
            .option("connection.uri", connection_uri)
            .option("database", database)
            .option("collection", collection)
        )
    else:
        if path is None:
            raise ValueError("give a path or a connection_uri")
        reader = spark.read.format(fmt)
    if schema:
        reader = reader.schema(schema)
    reader = reader.options(**(options or {}))
    return reader.load() if connection_uri else reader.load(path)
