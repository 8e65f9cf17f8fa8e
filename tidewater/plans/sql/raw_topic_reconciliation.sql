-- Raw table against topic log per topic partition of the raw table.
WITH r AS (
    SELECT DISTINCT topic, "partition", TRY_CAST("offset" AS BIGINT) AS o
    FROM raw_landing WHERE TRY_CAST("offset" AS BIGINT) IS NOT NULL
), t AS (
    SELECT DISTINCT topic, "partition", "offset" AS o FROM topic_messages
), b AS (
    SELECT topic, "partition", min(o) AS raw_from, max(o) AS raw_till, count(*) AS raw_messages
    FROM r GROUP BY 1, 2
)
SELECT b.topic, b."partition", raw_from, raw_till, raw_messages,
       (SELECT count(*) FROM t WHERE t.topic = b.topic AND t."partition" = b."partition"
            AND t.o BETWEEN raw_from AND raw_till) AS topic_in_range,
       (SELECT count(*) FROM t WHERE t.topic = b.topic AND t."partition" = b."partition"
            AND t.o BETWEEN raw_from AND raw_till
            AND NOT EXISTS (SELECT 1 FROM r WHERE r.topic = t.topic AND r."partition" = t."partition" AND r.o = t.o)) AS missing_in_raw,
       (SELECT count(*) FROM r WHERE r.topic = b.topic AND r."partition" = b."partition"
            AND NOT EXISTS (SELECT 1 FROM t WHERE t.topic = r.topic AND t."partition" = r."partition" AND t.o = r.o)) AS only_in_raw
FROM b
