-- Distinct messages per topic partition, share of the topic and ratio to the mean partition.
WITH per_partition AS (
    SELECT topic, "partition", count(*) AS messages
    FROM (SELECT DISTINCT topic, "partition", "offset" FROM topic_messages)
    GROUP BY topic, "partition"
), totals AS (
    SELECT topic, sum(messages) AS topic_messages, count(*) AS partitions FROM per_partition GROUP BY topic
)
SELECT topic, "partition", messages, messages / topic_messages AS share,
       messages * partitions / topic_messages AS to_mean
FROM per_partition JOIN totals USING (topic)
