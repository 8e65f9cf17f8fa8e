-- Daily runs from an empty cursor: each lands what became visible since the last run.
WITH positions AS (
    SELECT DISTINCT "partition", "offset", "timestamp" FROM topic_messages WHERE topic = 'device.telemetry'
), runs AS (
    SELECT r, TIMESTAMPTZ '2026-09-02 00:00:00+00' + r * INTERVAL 1 DAY AS c FROM range(0, 61) t(r)
), visible AS (
    SELECT r, c, positions."partition", max(positions."offset") AS hw
    FROM runs JOIN positions ON positions."timestamp" < runs.c
    GROUP BY r, c, positions."partition"
), cursors AS (
    SELECT *, max(hw) OVER (PARTITION BY "partition" ORDER BY r
                            ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS cursor
    FROM visible
)
SELECT c AS run_at, cursors."partition", min(positions."offset") AS from_offset,
       max(positions."offset") AS till_offset, count(*) AS row_count
FROM cursors JOIN positions
  ON positions."partition" = cursors."partition" AND positions."offset" <= cursors.hw
 AND (cursors.cursor IS NULL OR positions."offset" > cursors.cursor)
GROUP BY c, cursors."partition"
