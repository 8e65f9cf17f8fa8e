"""Changes by key rewrite only what they touch, and seen offsets stay few."""

from __future__ import annotations

import datetime as dt
import json
import random

import pytest
from pyspark.sql import functions as F
from tidewater.plans.document_updates import upsert_collection
from tidewater.schemas import DOCUMENT_DDL, MESSAGE_DDL
from tidewater.sinks import BucketedTable


def contents(table):
    return sorted(map(tuple, table.read().collect()))


def test_an_update_of_one_document_rewrites_one_bucket(spark, scratch):
    table = BucketedTable(spark, f"{scratch}/docs", DOCUMENT_DDL, ["_id"], buckets=8)
    docs = [(f"{i:024x}", f"title {i}", None, ["t"], i, None, "en", None) for i in range(200)]
    table.write(spark.createDataFrame(docs, DOCUMENT_DDL))
    before = set(table.read().inputFiles())
    assert len(before) == 8
    update = [(1, json.dumps({"_id": docs[7][0], "title": "new"}), None)]
    updates = spark.createDataFrame(update, "upd_seq BIGINT, doc STRING, received_at TIMESTAMP")
    for _ in range(2):
        after = {r["_id"]: r["title"] for r in upsert_collection(spark, table, updates, "merge").collect()}
        assert after == {d[0]: d[1] for d in docs} | {docs[7][0]: "new"}
        assert len(set(table.read().inputFiles()) & before) == 7


def test_a_failing_change_leaves_the_table_as_it_was(spark, scratch):
    table = BucketedTable(spark, f"{scratch}/t", "k INT, v STRING", ["k"], buckets=4)
    assert contents(table) == []
    table.add(spark.createDataFrame([(i, "a") for i in range(20)], "k INT, v STRING"))
    table.add(spark.createDataFrame([(99, "b")], "k INT, v STRING"))
    before = contents(table)
    keys = spark.createDataFrame([(3,)], "k INT")
    with pytest.raises(Exception, match="broken"):
        table.change(keys, lambda rows: rows.withColumn("v", F.raise_error(F.lit("broken"))), mark=5)
    assert contents(table) == before and table.mark() is None
    with pytest.raises(ValueError):
        table.change(keys, lambda rows: spark.createDataFrame([(i, "x") for i in range(50)], "k INT, v STRING"))
    table.change(keys, lambda rows: rows.where("k != 3"), mark=5)
    assert contents(table) == [r for r in before if r[0] != 3] and table.mark() == 5
