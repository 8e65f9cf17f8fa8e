-- Raw rows of orders_eu_ETL for consumer fraud_scoring: above its cursor, up to the commit.
WITH k AS (
    SELECT * FROM offset_control WHERE _id = 'orders_eu_ETL'
), upper AS (
    SELECT topic_name AS topic, TRY_CAST(e.key AS INTEGER) AS p, e.value AS hi
    FROM (SELECT topic_name, unnest(map_entries(till_offset)) AS e FROM k)
), acks AS (
    SELECT "partition", processed_offset FROM (
        SELECT *, row_number() OVER (PARTITION BY "partition" ORDER BY acked_at DESC, ack_id DESC) AS rn
        FROM (SELECT DISTINCT * FROM consumer_acks)
        WHERE control_id = 'orders_eu_ETL'
          AND lower(regexp_replace(consumer, '^\s+|\s+$', '', 'g')) = 'fraud_scoring'
          AND processed_offset IS NOT NULL)
    WHERE rn = 1
), bounds AS (
    SELECT upper.topic, upper.p, upper.hi, acks.processed_offset AS lo
    FROM upper LEFT JOIN acks ON acks."partition" = upper.p
), rows AS (
    SELECT r.*, TRY_CAST(r."offset" AS BIGINT) AS o
    FROM raw_landing r JOIN bounds ON r.topic = bounds.topic AND r."partition" = bounds.p
    WHERE TRY_CAST(r."offset" AS BIGINT) <= bounds.hi
      AND (bounds.lo IS NULL OR TRY_CAST(r."offset" AS BIGINT) > bounds.lo)
), firsts AS (
    SELECT *, row_number() OVER (PARTITION BY topic, "partition", o ORDER BY processed_timestamp, key NULLS FIRST,
                                                               value NULLS FIRST, "offset", "timestamp" NULLS FIRST) AS rn
    FROM rows
)
SELECT key, value, topic, "partition", "offset", "timestamp", processed_timestamp
FROM firsts WHERE rn = 1
