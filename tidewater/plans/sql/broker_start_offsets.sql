-- Start offsets per control, for exactly the partitions of its topic.
WITH parts AS (
    SELECT DISTINCT topic, "partition" AS p FROM topic_messages
), stored AS (
    SELECT c._id, c.topic_name, p, map_extract(c.till_offset, CAST(p AS VARCHAR))[1] AS o
    FROM offset_control c JOIN parts ON topic = topic_name
)
SELECT _id, topic_name,
       map_from_entries(list({'k': CAST(p AS VARCHAR), 'v': CASE WHEN o >= 0 THEN o + 1 ELSE -2 END} ORDER BY p))
           AS start_offsets
FROM stored GROUP BY ALL
