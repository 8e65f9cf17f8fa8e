-- One commit record per topic of the raw table taken as one batch (group ETL).
WITH ranges AS (
    SELECT topic, "partition", min(o) AS lo, max(o) AS hi
    FROM (SELECT topic, "partition", TRY_CAST("offset" AS BIGINT) AS o FROM raw_landing)
    WHERE o IS NOT NULL GROUP BY 1, 2
)
SELECT topic || '_ETL' AS _id,
       map_from_entries(list({'k': CAST("partition" AS VARCHAR), 'v': hi} ORDER BY "partition")) AS till_offset,
       map_from_entries(list({'k': CAST("partition" AS VARCHAR), 'v': lo} ORDER BY "partition")) AS from_offset,
       TIMESTAMPTZ '2026-11-01 00:00:00+00' AS kafka_update_timestamp
FROM ranges GROUP BY topic
