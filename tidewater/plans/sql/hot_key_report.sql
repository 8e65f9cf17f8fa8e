-- Five busiest keys per topic and their share of the topic's distinct messages.
WITH positions AS (
    SELECT DISTINCT topic, "partition", "offset", key FROM topic_messages
), totals AS (
    SELECT topic, count(*) AS total FROM positions GROUP BY topic
), per_key AS (
    SELECT topic, key, count(*) AS messages FROM positions WHERE key IS NOT NULL GROUP BY topic, key
), ranked AS (
    SELECT *, row_number() OVER (PARTITION BY topic ORDER BY messages DESC, key ASC) AS rank FROM per_key
)
SELECT ranked.topic, CAST(rank AS INTEGER) AS rank, decode(key) AS key, messages,
       messages / total AS share
FROM ranked JOIN totals USING (topic)
WHERE rank <= 5
