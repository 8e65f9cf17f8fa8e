-- Holes between consecutive distinct offsets of each topic partition.
WITH positions AS (
    SELECT DISTINCT topic, "partition", "offset" FROM topic_messages
), paired AS (
    SELECT topic, "partition", "offset",
           lag("offset") OVER (PARTITION BY topic, "partition" ORDER BY "offset") AS prev
    FROM positions
)
SELECT topic, "partition", prev + 1 AS gap_from, "offset" - 1 AS gap_to, "offset" - prev - 1 AS missing
FROM paired
WHERE "offset" - prev > 1
