"""Size checks in front of broadcast joins."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Largest side, in rows, that is broadcast on an explicit hint.  Control
#: documents, cursor rows and per-partition bounds stay far below it: they
#: grow with topics and partitions, not with messages.
BROADCAST_ROW_LIMIT = 200_000


def small_side(df: DataFrame, max_rows: int = BROADCAST_ROW_LIMIT) -> DataFrame:
    """Broadcast ``df`` when it holds at most ``max_rows`` rows.

    Only for sides that are cheap to count (metadata tables or frames
    already reduced to metadata size).  Beyond the limit the frame is
    returned unhinted and the planner (with adaptive execution) picks a
    shuffle join.
    """
    rows = df.limit(max_rows + 1).count()
    return F.broadcast(df) if rows <= max_rows else df
