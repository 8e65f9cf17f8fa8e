"""Blocked ordered scans against brute force, with tiny blocks so that the
cross-block path is exercised."""

from __future__ import annotations

import datetime as dt
import random

import pytest

from tidewater.operators import sequence
from tidewater.schemas import MESSAGE_DDL

UTC = dt.timezone.utc
START = dt.datetime(2026, 9, 2, tzinfo=UTC)


def random_log(seed: int):
    """A small log with gaps, out-of-order times, repeats and offsets past 2**31."""
    rng = random.Random(seed)
    rows = []
    for topic in ("a", "b"):
        for part in range(3):
            offset = rng.choice([0, 5, 2**31 - 3])
            moment = START - dt.timedelta(days=1)
            for _ in range(rng.randint(1, 30)):
                offset += rng.choice([1, 1, 1, 2, 5])
                moment += dt.timedelta(minutes=rng.randint(1, 600))
                late = moment - dt.timedelta(hours=rng.choice([0, 0, 0, 2, 30]))
                rows.append((b"k", b"v", topic, part, offset, late, 0))
    rows += rng.sample(rows, 5)
    rng.shuffle(rows)
    return rows


def distinct(rows):
    return {(r[2], r[3], r[4]): r[5] for r in rows}


def brute_late(rows, threshold=dt.timedelta(hours=1)):
    msgs = distinct(rows)
    out = set()
    for (t, p, o), ts in msgs.items():
        earlier = [v for (t2, p2, o2), v in msgs.items() if t2 == t and p2 == p and o2 < o]
        if earlier and max(earlier) - ts > threshold:
            lateness = (max(earlier) - ts) // dt.timedelta(seconds=1)
            out.add((t, p, o, ts.replace(tzinfo=None), max(earlier).replace(tzinfo=None), lateness))
    return out


def brute_gaps(rows):
    msgs = sorted(distinct(rows))
    out = set()
    for (t, p, o), (t2, p2, o2) in zip(msgs, msgs[1:]):
        if (t, p) == (t2, p2) and o2 - o > 1:
            out.add((t, p, o + 1, o2 - 1, o2 - o - 1))
    return out


def brute_backfill(rows, topic, runs):
    msgs = {(p, o): ts for (t, p, o), ts in distinct(rows).items() if t == topic}
    cursor: dict[int, int] = {}
    out = set()
    for r in range(runs):
        at = START + dt.timedelta(days=r)
        for part in sorted({p for p, _ in msgs}):
            visible = [o for (p, o), ts in msgs.items() if p == part and ts < at]
            if not visible:
                continue
            hw = max(visible)
            landed = [o for (p, o) in msgs if p == part and o <= hw and o > cursor.get(part, -1)]
            if landed:
                out.add((at.replace(tzinfo=None), part, min(landed), max(landed), len(landed)))
                cursor[part] = max(landed)
    return out


@pytest.mark.parametrize("seed,bits", [(1, 1), (2, 2), (3, 3), (4, 16)])
def test_late_messages(spark, seed, bits):
    rows = random_log(seed)
    df = spark.createDataFrame(rows, MESSAGE_DDL)
    got = {tuple(r) for r in sequence.late_messages(df, block_bits=bits).collect()}
    assert got == brute_late(rows)


@pytest.mark.parametrize("seed,bits", [(5, 1), (6, 2), (7, 16)])
def test_offset_gaps(spark, seed, bits):
    rows = random_log(seed)
    df = spark.createDataFrame(rows, MESSAGE_DDL)
    got = {tuple(r) for r in sequence.offset_gaps(df, block_bits=bits).collect()}
    assert got == brute_gaps(rows)


@pytest.mark.parametrize("seed,bits", [(8, 1), (9, 3), (10, 16)])
def test_backfill_schedule(spark, seed, bits):
    rows = random_log(seed)
    df = spark.createDataFrame(rows, MESSAGE_DDL).where("topic = 'a'")
    got = {tuple(r) for r in sequence.backfill_schedule(df, START, 20, block_bits=bits).collect()}
    assert got == brute_backfill(rows, "a", 20)
