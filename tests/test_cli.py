"""The command line runs the jobs and reports a summary."""

from __future__ import annotations

import datetime as dt
import json

from support import dataset
from tidewater import cli
from tidewater.schemas import CONTROL_DDL, MESSAGE_DDL
from tidewater.sinks import ControlStore

UTC = dt.timezone.utc


def test_report_writes_parquet(spark, scratch, capsys):
    assert cli.main(["report", "partition_skew_report", "--tables", dataset("sf0.001"),
                     "--out", f"{scratch}/skew"]) == 0
    assert json.loads(capsys.readouterr().out.strip().splitlines()[-1])["report"] == "partition_skew_report"
    assert spark.read.parquet(f"{scratch}/skew").count() > 0


def test_ingest_group_from_a_log_export(spark, scratch, capsys):
    moment = dt.datetime(2026, 10, 1, tzinfo=UTC)
    spark.createDataFrame(
        [(b"k", b"{}", "orders", p, o, moment, 0) for p in range(2) for o in range(3)], MESSAGE_DDL
    ).write.parquet(f"{scratch}/log")
    doc = ("orders_ETL", "orders", "ETL", None, {"0": 0}, "b:9092", f"cli_{abs(hash(scratch)) % 10**8}.landing",
           "/raw/landing", 15, None, None, None)
    ControlStore(spark, f"{scratch}/control").save(spark.createDataFrame([doc], CONTROL_DDL))
    assert cli.main([
        "ingest", "--log-path", f"{scratch}/log", "--controls", f"{scratch}/control",
        "--audit", f"{scratch}/audit", "--group", "ETL", "--storage-root", f"{scratch}/lake",
        "--now", "2026-10-02T00:00:00",
    ]) == 0
    summary = json.loads(capsys.readouterr().out.strip().splitlines()[-1])
    assert summary == [{"_id": "orders_ETL", "topic_name": "orders", "status": "landed", "rows_landed": 5}]


def test_catchup_report_from_the_command_line(spark, scratch, capsys):
    assert cli.main(["report", "consumer_catchup_estimate", "--tables", dataset("sf0.001"),
                     "--out", f"{scratch}/catchup"]) == 0
    capsys.readouterr()
    assert spark.read.parquet(f"{scratch}/catchup").columns == [
        "control_id", "consumer", "partition", "unacked_messages", "offsets_per_hour", "hours_to_catch_up"
    ]
