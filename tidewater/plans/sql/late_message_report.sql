-- Messages more than an hour older than the latest earlier offset of their partition.
WITH positions AS (
    SELECT DISTINCT topic, "partition", "offset", "timestamp" FROM topic_messages
), prior AS (
    SELECT *, max("timestamp") OVER (
        PARTITION BY topic, "partition" ORDER BY "offset"
        ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prior_max_timestamp
    FROM positions
)
SELECT topic, "partition", "offset", "timestamp", prior_max_timestamp,
       (epoch_us(prior_max_timestamp) - epoch_us("timestamp")) // 1000000 AS lateness_seconds
FROM prior
WHERE epoch_us(prior_max_timestamp) - epoch_us("timestamp") > 3600000000
