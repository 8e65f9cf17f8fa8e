"""Payload checks, UTC rendering and audit ranges on small made-up rows."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F
from tidewater.functions.text import job_id_text, utc_date, utc_text
from tidewater.operators import documents
from tidewater.operators.audit import range_continuity
from tidewater.schemas import AUDIT_DDL, DOCUMENT_DDL


def test_times_are_rendered_in_utc_in_any_session(spark):
    rows = spark.sql("SELECT TIMESTAMP'2026-03-29 02:30:00.120Z' AS t")
    spark.conf.set("spark.sql.session.timeZone", "Europe/Berlin")
    try:
        row = rows.select(utc_text("t"), utc_date("t"), job_id_text("t")).first()
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert tuple(row) == ("2026-03-29 02:30:00.12", dt.date(2026, 3, 29), "20260329023000")


def test_a_small_range_landed_again_leaves_no_gap(spark):
    runs = [(0, 100), (50, 60), (101, 150)]
    rows = [
        (f"2026100{i}000000", dt.datetime(2026, 10, i + 1), "c", "t", "ETL", None, {"0": a}, {"0": b}, None, None, None, 1)
        for i, (a, b) in enumerate(runs)
    ]
    found = range_continuity(spark.createDataFrame(rows, AUDIT_DDL)).collect()
    assert [(r["status"], r["from_offset"]) for r in found] == [("overlap", 50)]


def test_a_field_of_another_type_is_reported_and_keeps_the_stored_value(spark):
    # made up for the test: one stored document and two updates of it
    docs = spark.createDataFrame([("a", "t", None, None, 5, None, None, None)], DOCUMENT_DDL)
    rows = [(1, '{"_id":"a","viewers":"many","title":null}'), (2, '{"_id":"a","tags":"x"}')]
    updates = spark.createDataFrame(rows, "upd_seq BIGINT, doc STRING").withColumn("received_at", F.current_timestamp())
    parsed = documents.parse_updates(updates)
    merged = documents.merge_documents(docs, parsed).first()
    assert (merged["viewers"], merged["title"]) == (5, None)
    assert {r["reason"] for r in documents.rejected_updates(parsed).collect()} == {"mistyped:viewers", "mistyped:tags"}
