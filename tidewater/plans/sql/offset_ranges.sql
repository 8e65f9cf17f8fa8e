-- Numeric offset range and row count per topic partition of the raw table.
SELECT topic, "partition",
       min(TRY_CAST("offset" AS BIGINT)) AS from_offset,
       max(TRY_CAST("offset" AS BIGINT)) AS till_offset,
       count(*) AS row_count
FROM raw_landing
WHERE TRY_CAST("offset" AS BIGINT) IS NOT NULL
GROUP BY topic, "partition"
