-- Per-partition traffic of the whole log (the default query over the message view).
SELECT topic, "partition", count(*) AS messages,
       min("offset") AS first_offset, max("offset") AS last_offset,
       count(*) - count(value) AS tombstones
FROM topic_messages GROUP BY topic, "partition"
