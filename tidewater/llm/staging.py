"""Tables written between the steps of an operator."""

from __future__ import annotations

from pyspark.sql import DataFrame

from tidewater.session import run_folder


def stage(df: DataFrame, label: str, compression: str = "zstd") -> DataFrame:
    """Write ``df`` below the shared checkpoint folder and return it as read from there.

    Later steps read the files instead of computing ``df`` again, also after
    executors were lost.  The files stay until the folder is cleaned up,
    because the returned frame (and results built on it) are read lazily.
    """
    spark = df.sparkSession
    path = run_folder(spark, label)
    df.write.option("compression", compression).parquet(path)
    return spark.read.schema(df.schema).parquet(path)
