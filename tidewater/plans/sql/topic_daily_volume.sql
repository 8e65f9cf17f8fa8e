-- Messages, distinct keys, payload bytes and tombstones per topic and UTC day.
WITH positions AS (
    SELECT DISTINCT topic, "partition", "offset", key, value, "timestamp" FROM topic_messages
)
SELECT topic, CAST(timezone('UTC', "timestamp") AS DATE) AS day,
       count(*) AS messages,
       count(DISTINCT key) AS distinct_keys,
       CAST(coalesce(sum(coalesce(octet_length(value), 0)), 0) AS BIGINT) AS value_bytes,
       count(*) FILTER (WHERE value IS NULL) AS tombstones
FROM positions
GROUP BY 1, 2
