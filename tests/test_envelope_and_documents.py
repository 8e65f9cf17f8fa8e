"""Envelope text forms, JSON rendering and document upserts."""

from __future__ import annotations

import datetime as dt
import json
import re

from tidewater.operators import documents as docs
from tidewater.schemas import DOCUMENT_DDL, MESSAGE_DDL

UTC = dt.timezone.utc


def collection(spark):
    created = dt.datetime(2026, 1, 1, tzinfo=UTC)
    return spark.createDataFrame(
        [
            ("a", "title a", "desc a", ["x"], 1, created, "en", ("n", "@n")),
            ("b", "title b", None, None, 2, created, "de", None),
        ],
        DOCUMENT_DDL,
    )


def updates(spark, docs_):
    return spark.createDataFrame(
        [(i, d, dt.datetime(2026, 11, 1, tzinfo=UTC)) for i, d in docs_],
        "upd_seq BIGINT, doc STRING, received_at TIMESTAMP",
    )


def as_dict(df):
    return {r["_id"]: r.asDict(recursive=True) for r in df.collect()}


def test_replace_and_merge_differ(spark):
    # made up for the test: update records, one truncated and one without an id
    upd = updates(spark, [
        (1, '{"_id": "a", "viewers": 9}'),
        (2, '{"_id": "b", "title": null}'),
        (3, '{"_id": "new", "title": "fresh", "rating": 5}'),
        (4, '{"_id": "a", "viewers": 10'),
        (5, '{"title": "no id"}'),
        (1, '{"_id": "a", "viewers": 9}'),
    ])
    parsed = docs.parse_updates(upd)
    replaced = as_dict(docs.replace_documents(collection(spark), parsed))
    merged = as_dict(docs.merge_documents(collection(spark), parsed))
    assert replaced["a"]["viewers"] == 9 and replaced["a"]["title"] is None
    assert replaced["a"]["lang"] is None
    assert merged["a"]["viewers"] == 9 and merged["a"]["title"] == "title a"
    assert merged["a"]["lang"] == "en"
    assert merged["b"]["title"] is None and merged["b"]["viewers"] == 2
    assert merged["new"]["title"] == "fresh" and merged["new"]["created_at"] is None
    assert set(replaced) == set(merged) == {"a", "b", "new"}
    rejected = {r["upd_seq"]: r["reason"] for r in docs.rejected_updates(parsed).collect()}
    assert rejected == {4: "not_a_json_object", 5: "no_id"}


def test_merge_applies_in_sequence_and_is_idempotent(spark):
    upd = updates(spark, [
        (3, '{"_id": "a", "title": "third"}'),
        (1, '{"_id": "a", "title": "first", "viewers": 100}'),
        (2, '{"_id": "a", "viewers": null}'),
    ])
    parsed = docs.parse_updates(upd)
    once = docs.merge_documents(collection(spark), parsed)
    twice = docs.merge_documents(once, parsed)
    assert as_dict(once)["a"]["title"] == "third"
    assert as_dict(once)["a"]["viewers"] is None
    assert as_dict(once) == as_dict(twice)
    replaced_once = docs.replace_documents(collection(spark), parsed)
    assert as_dict(docs.replace_documents(replaced_once, parsed)) == as_dict(replaced_once)


def test_insert_gives_fresh_distinct_ids(spark):
    # made up for the test: update records, one not JSON at all
    upd = updates(spark, [
        (1, '{"title": "same"}'),
        (2, '{"title": "same"}'),
        (3, '{"_id": "a", "title": "has id"}'),
        (4, "not json"),
    ])
    new = docs.insert_documents(collection(spark), docs.parse_updates(upd), "run-1").collect()
    ids = [r["_id"] for r in new]
    assert len(new) == 2 and len(set(ids)) == 2
    assert all(re.fullmatch(r"[0-9a-f]{24}", i) for i in ids)
    assert {r["title"] for r in new} == {"same"}


def test_tag_counts_normalise(spark):
    created = dt.datetime(2026, 1, 1, tzinfo=UTC)
    df = spark.createDataFrame(
        [
            ("a", None, None, ["Spark", " spark ", "", None], 1, created, None, None),
            ("b", None, None, ["SPARK"], 1, created, None, None),
            ("c", None, None, None, 1, created, None, None),
        ],
        DOCUMENT_DDL,
    )
    got = {r["tag"]: (r["documents"], r["occurrences"]) for r in docs.tag_counts(df).collect()}
    assert got == {"spark": (2, 3)}
