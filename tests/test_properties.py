"""Cursor arithmetic against a Python model over many random cases, in one job each."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from tidewater.functions.maps import cursor_value
from tidewater.operators.offsets import legacy_next_start, merge_cursor_maps, next_start

MAP = "map<string,bigint>"


def random_map(rng):
    if rng.random() < 0.1:
        return None
    keys = rng.sample(range(8), rng.randint(0, 5))
    return {str(k): rng.choice([-3, -1, 0, rng.randint(1, 10**6), 2**31 + rng.randint(0, 9)]) for k in keys}


def test_merged_cursors_never_move_back(spark):
    rng = random.Random(7)
    cases = [(i, random_map(rng), random_map(rng)) for i in range(300)]
    df = spark.createDataFrame(cases, f"i INT, old {MAP}, new {MAP}")
    got = {r["i"]: r["m"] for r in df.select("i", merge_cursor_maps(F.col("old"), F.col("new")).alias("m")).collect()}
    for i, old, new in cases:
        old, new = old or {}, new or {}
        want = {k: max(v for v in (old.get(k), new.get(k)) if v is not None) for k in set(old) | set(new)}
        assert got[i] == want
        assert all(got[i][k] >= v for k, v in old.items())


def test_start_rules_and_cursor_lookup(spark):
    rng = random.Random(11)
    cases = [(i, random_map(rng), rng.randint(0, 8)) for i in range(300)]
    df = spark.createDataFrame(cases, f"i INT, m {MAP}, p INT")
    stored = F.try_element_at(F.col("m"), F.col("p").cast("string"))
    rows = df.select(
        "i",
        cursor_value(F.col("m"), F.col("p")).alias("cursor"),
        next_start(stored).alias("start"),
        legacy_next_start(stored).alias("legacy"),
    ).collect()
    got = {r["i"]: (r["cursor"], r["start"], r["legacy"]) for r in rows}
    for i, m, p in cases:
        value = (m or {}).get(str(p))
        cursor = value if value is not None and value >= 0 else None
        start = value + 1 if value is not None and value >= 0 else -2
        legacy = None if value is None else (0 if value == 0 else value + 1)
        assert got[i] == (cursor, start, legacy)
