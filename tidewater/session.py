"""Session construction and shared storage locations."""

from __future__ import annotations

import contextlib
import re
import tempfile
import uuid
from collections.abc import Iterator

from pyspark.sql import SparkSession


def build_session(
    app_name: str = "tidewater",
    master: str | None = None,
    shuffle_partitions: int | None = None,
    extra: dict[str, str] | None = None,
) -> SparkSession:
    """Create (or reuse) a session configured the way the jobs expect.

    All jobs render and bucket times in UTC, so the session zone is UTC.
    Adaptive execution stays on so shuffle partition counts and join
    strategies are re-planned from runtime sizes, and skewed joins are split.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    settings = {
        "spark.sql.session.timeZone": "UTC",
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.execution.arrow.pyspark.enabled": "true",
        # a JSON object that repeats a field is still one object
        "spark.sql.variant.allowDuplicateKeys": "true",
        "spark.ui.enabled": "false",
        "spark.ui.showConsoleProgress": "false",
    }
    if shuffle_partitions:
        settings["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    settings.update(extra or {})
    for key, value in settings.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def shared_folder(spark: SparkSession) -> str:
    """The cluster-wide folder named by ``spark.checkpoint.dir``.

    Jobs keep staging copies, stream checkpoints and side outputs below it
    when the caller gives no explicit location.  It must be storage that all
    executors share (HDFS, object storage), never a machine-local folder.
    Only a session in local mode, whose one machine shares every folder with
    itself, may leave it unset; it then gets a new temporary folder.
    """
    folder = spark.conf.get("spark.checkpoint.dir", None)
    if not folder:
        folder = spark.sparkContext.getCheckpointDir()
    if not folder and re.fullmatch(r"local(\[.*\])?", spark.sparkContext.master):
        spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="tidewater-"))
        folder = spark.sparkContext.getCheckpointDir()
    if not folder:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; configure a shared folder for job outputs"
        )
    return folder.rstrip("/")


def run_folder(spark: SparkSession, label: str) -> str:
    """A fresh, not yet existing folder below :func:`shared_folder` for one run."""
    return f"{shared_folder(spark)}/tidewater/{label}-{uuid.uuid4().hex[:12]}"


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Point ``SparkContext.setCheckpointDir`` at the shared folder.

    ``DataFrame.checkpoint()`` needs the context-level setting; the
    configuration key alone is not always applied to a running context.
    """
    folder = shared_folder(spark)
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(folder)
    return folder


@contextlib.contextmanager
def describe(spark: SparkSession, text: str) -> Iterator[None]:
    """Label the Spark jobs started inside the block (UI, event log, history).

    The previous description is restored afterwards, so nested labels and
    callers' own labels survive.
    """
    context = spark.sparkContext
    previous = context.getLocalProperty("spark.job.description")
    context.setJobDescription(text)
    try:
        yield
    finally:
        context.setJobDescription(previous)
