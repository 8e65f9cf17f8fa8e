"""Readers of the raw table see each rewrite as a whole or not at all."""

from __future__ import annotations

import datetime as dt
import uuid

import pytest
from pyspark.sql import functions as F

from tidewater.schemas import RAW_DDL
from tidewater.sinks import RawTable

UTC = dt.timezone.utc
DAY = dt.datetime(2026, 10, 1, tzinfo=UTC)


def landed(spark, scratch, runs):
    """A registered raw table in which each run left a small file for each of its topics and dates."""
    raw = RawTable(spark, f"{scratch}/raw", f"raw_{uuid.uuid4().hex[:8]}.landing")
    for run in runs:
        raw.append(spark.createDataFrame(run, RAW_DDL).coalesce(1))
    raw.register()
    return raw


def row(topic, offset, day=0, value="v"):
    return ("k", value, topic, 0, str(offset), None, None if day is None else DAY + dt.timedelta(days=day))


def contents(frame):
    return sorted(map(tuple, frame.collect()), key=repr)


def files(raw):
    return {path for path in raw.stored().inputFiles()}


RUNS = [
    [row("a", 1), row("a", 1), row("b", 1), row("a", 5, None)],
    [row("a", 2), row("a", 1), row("a", 3, 1)],
    [row("a", 4), row("b", 2), row("a", 6, None), row("a", None)],
]


def test_compaction_keeps_every_row_in_fewer_files(spark, scratch):
    raw = landed(spark, scratch, RUNS)
    before, old = contents(raw.rows()), files(raw)
    assert raw.compact() == 3  # both topics of the first date, and rows without a date
    assert contents(raw.rows()) == contents(spark.table(raw.name)) == before
    assert len(files(raw)) == 4 < len(old)
    new = files(raw)
    assert raw.compact() == 0
    assert files(raw) == new
    by_path = RawTable(spark, raw.path)
    assert contents(by_path.rows()) == before


def test_compaction_cuts_large_dates_into_several_files(spark, scratch):
    runs = [[row("a", i * 100 + j, 0, uuid.uuid4().hex) for j in range(100)] for i in range(6)]
    raw = landed(spark, scratch, runs)
    before = contents(raw.rows())
    raw.compact(full=10_000)
    assert 1 < len(files(raw)) < 6
    assert contents(raw.rows()) == before


def test_a_reader_sees_old_rows_until_the_new_ones_are_complete(spark, scratch, monkeypatch):
    raw = landed(spark, scratch, RUNS)
    before, seen = contents(raw.rows()), []
    write = RawTable._write

    def watched(self, stored, name):
        write(self, stored, name)
        if "files" in stored.columns:  # the rewrite, not the landing below
            seen.extend(contents(table) for table in (raw.rows(), spark.table(raw.name), RawTable(spark, raw.path).rows()))
            raw.append(spark.createDataFrame([row("a", 99)], RAW_DDL))

    monkeypatch.setattr(RawTable, "_write", watched)
    raw.compact()
    assert seen == [before] * 3
    # what landed meanwhile is there as well
    late = contents(spark.createDataFrame([row("a", 99)], RAW_DDL))
    assert contents(raw.rows()) == contents(spark.table(raw.name)) == sorted(before + late, key=repr)


def test_a_rewrite_that_dies_leaves_the_old_rows(spark, scratch, monkeypatch):
    raw = landed(spark, scratch, RUNS)
    before = contents(raw.rows())
    add = RawTable._add_partitions

    def dies(self, partitions):
        add(self, partitions)
        raise OSError("the driver died")

    monkeypatch.setattr(RawTable, "_add_partitions", dies)
    with pytest.raises(OSError):
        raw.compact()
    monkeypatch.undo()
    raw.register()
    assert contents(raw.rows()) == contents(spark.table(raw.name)) == before
    raw.compact()
    assert contents(raw.rows()) == contents(spark.table(raw.name)) == before


def test_retention_also_removes_replaced_files(spark, scratch):
    raw = landed(spark, scratch, RUNS)
    raw.compact()
    assert raw.purge(DAY.date() + dt.timedelta(days=15), 15) == 2
    left = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(raw.path).select("path")
    assert not [r["path"] for r in left.collect() if f"processed_date={DAY.date()}" in r["path"]]
    assert sorted(r["offset"] for r in raw.rows().collect()) == ["3", "5", "6"]


def test_an_append_computes_its_batch_once(spark, scratch):
    raw = landed(spark, scratch, RUNS)
    computed = spark.sparkContext.accumulator(0)

    def counted(batches):
        for batch in batches:
            computed.add(batch.num_rows)
            yield batch

    batch = spark.createDataFrame([row("a", i, 5) for i in range(7)], RAW_DDL).mapInArrow(counted, RAW_DDL)
    raw.append(batch, [(DAY.date() + dt.timedelta(days=5), "a")])
    assert computed.value == 7
    assert spark.table(raw.name).where(F.col("processed_timestamp") > DAY + dt.timedelta(days=4)).count() == 7
