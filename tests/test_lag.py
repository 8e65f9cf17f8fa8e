"""Messages above cursors, against plain Python."""

from __future__ import annotations

import random

from tidewater.operators.lag import messages_above


def test_running_totals_equal_brute_force(spark):
    draw = random.Random(5)
    # made up: sparse offsets in three partitions, some stored twice
    log = [("t", part, draw.randrange(200)) for part in (0, 1, 2) for _ in range(120)]
    cursors = [("t", draw.randrange(4), draw.choice([None, -3, draw.randrange(230)])) for _ in range(150)]
    cursors += [("u", 0, None)]
    expected = {
        (topic, part, cursor): sum(
            t == topic and p == part and (cursor is None or offset > cursor) for t, p, offset in set(log)
        )
        for topic, part, cursor in cursors
    }
    messages = spark.createDataFrame(log, "topic STRING, partition INT, offset BIGINT")
    wanted = spark.createDataFrame(cursors, "topic STRING, partition INT, cursor BIGINT")
    for bits in (2, 4, 16):
        rows = messages_above(messages, wanted, bits).collect()
        assert {tuple(r)[:3]: r["above"] for r in rows} == expected
        assert len(rows) == len(expected)


def test_only_blocks_with_a_cursor_are_compared(spark):
    messages = spark.range(4000).selectExpr("'t' topic", "0 partition", "id offset")
    cursors = spark.range(50).selectExpr("'t' topic", "0 partition", "3950 + id cursor")
    found = messages_above(messages, cursors, block_bits=6)
    rows = found.collect()
    assert {r["cursor"]: r["above"] for r in rows} == {3950 + i: 49 - i for i in range(50)}

    pairs = []

    def visit(node):
        name = node.nodeName()
        if "Join" in name:
            pairs.append(node.metrics().apply("numOutputRows").value())
        if name == "AdaptiveSparkPlan":
            visit(node.executedPlan())
        elif "QueryStage" in name:
            visit(node.plan())
        children = node.children()
        for i in range(children.size()):
            visit(children.apply(i))

    visit(found._jdf.queryExecution().executedPlan())
    assert pairs and sum(pairs) < 50 * 64 * 2
