"""Queries that render payload text, checked against values computed in
Python from the raw bytes (DuckDB reads the tables, Python decodes)."""

from __future__ import annotations

import datetime as dt
import json
from collections import Counter

import pytest

from support import dataset, duckdb_rows, normal
from tidewater.plans import documents, topic_reports, viewer

UTC = dt.timezone.utc


def text(b):
    return None if b is None else bytes(b).decode("utf-8", "replace")


def ts_text(moment):
    moment = moment.astimezone(UTC)
    base = moment.strftime("%Y-%m-%d %H:%M:%S")
    fraction = f"{moment.microsecond:06d}".rstrip("0")
    return f"{base}.{fraction}" if fraction else base


def log_rows(folder, where="true"):
    _, rows = duckdb_rows(
        f'SELECT key, value, topic, "partition", "offset", "timestamp" FROM topic_messages WHERE {where}',
        dataset(folder),
    )
    return rows


def same(got, want):
    return Counter(tuple(normal(v) for v in r) for r in got) == Counter(
        tuple(normal(v) for v in r) for r in want
    )


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_envelope_decode_forms(spark, folder):
    rows = log_rows(folder)
    want = [(text(k), text(v), t, p, str(o), ts_text(ts)) for k, v, t, p, o, ts in rows]
    got = [tuple(r) for r in viewer.envelope_decode(spark, dataset(folder)).collect()]
    assert same(got, want)
    want_strings = [(a, b, c, str(d), e, f) for a, b, c, d, e, f in want]
    got_strings = [tuple(r) for r in viewer.envelope_decode_strings(spark, dataset(folder)).collect()]
    assert same(got_strings, want_strings)
    stamped = viewer.stamp_processed(spark, dataset(folder)).collect()
    assert {r["processed_timestamp"] for r in stamped} == {dt.datetime(2026, 11, 1)}
    assert len(stamped) == len(rows)


@pytest.mark.parametrize("text_order", [False, True])
def test_latest_messages(spark, text_order):
    rows = {(t, p, o): (k, v, ts) for k, v, t, p, o, ts in log_rows("sf0.01", "topic = 'orders_eu'")}
    order = sorted(rows, key=lambda m: ((str(m[2]) if text_order else m[2]), -m[1]), reverse=True)
    want = [
        (i + 1, text(rows[m][0]), text(rows[m][1]), m[0], str(m[1]), str(m[2]), ts_text(rows[m][2]))
        for i, m in enumerate(order[:20])
    ]
    job = viewer.latest_messages_text_order if text_order else viewer.latest_messages
    got = [tuple(r) for r in job(spark, dataset("sf0.01")).orderBy("rank").collect()]
    assert got == want


def test_compacted_address_view(spark):
    rows = {(t, p, o): (k, v, ts) for k, v, t, p, o, ts in log_rows("odd", "topic = 'cust.address.v1'")}
    latest = {}
    for (t, p, o), (k, v, ts) in rows.items():
        if k is None:
            continue
        rank = (ts, p, o)
        if bytes(k) not in latest or rank > latest[bytes(k)][0]:
            latest[bytes(k)] = (rank, v)
    want = [
        (text(k), text(v), rank[1], rank[2], rank[0])
        for k, (rank, v) in latest.items()
        if v is not None
    ]
    got = [tuple(r) for r in topic_reports.compacted_address_view(spark, dataset("odd")).collect()]
    assert same(got, want)


def test_envelope_encode_and_rows_to_json(spark):
    _, records = duckdb_rows("SELECT userId, addressLine1, city, changed_at FROM address_changes", dataset("odd"))
    got = viewer.envelope_encode(spark, dataset("odd")).collect()
    assert {(r["topic"], r["key"]) for r in got} == {("cust.address.v1", "address-sync")}
    parsed = Counter(
        tuple(sorted((k, dt.datetime.fromisoformat(v) if k == "changed_at" else v) for k, v in json.loads(r["value"]).items()))
        for r in got
    )
    names = ["userId", "addressLine1", "city", "changed_at"]
    want = Counter(
        tuple(sorted((n, x) for n, x in zip(names, rec) if x is not None)) for rec in records
    )
    assert parsed == want

    _, docs = duckdb_rows("SELECT _id, title, tags, viewers, author FROM doc_collection", dataset("odd"))
    rendered = {r["_id"]: json.loads(r["json"]) for r in documents.rows_to_json(spark, dataset("odd")).collect()}
    for _id, title, tags, viewers, author in docs:
        obj = rendered[_id]
        assert obj.get("title") == title and obj.get("tags") == tags and obj.get("viewers") == viewers
        if author is None:
            assert "author" not in obj
        else:
            assert obj["author"] == {k: v for k, v in author.items() if v is not None}


def test_quarantine_keeps_original_bytes(spark, scratch):
    report = topic_reports.payload_json_quarantine(spark, dataset("odd"), f"{scratch}/quarantine")
    invalid = {(r["topic"], r["partition"], r["offset"]) for r in report.where("status = 'invalid'").collect()}
    stored = spark.read.parquet(f"{scratch}/quarantine").collect()
    assert {(r["topic"], r["partition"], r["offset"]) for r in stored} == invalid
    originals = {(t, p, o): v for k, v, t, p, o, ts in log_rows("odd")}
    assert all(bytes(r["value"] or b"") == bytes(originals[(r["topic"], r["partition"], r["offset"])] or b"")
               for r in stored)
    assert {r["reason"] for r in stored} <= {"empty", "not_utf8", "not_json"}
