-- Cursors whose next start lies below the first offset still in the topic.
WITH cursors AS (
    SELECT _id, topic_name, TRY_CAST(e.key AS INTEGER) AS p, e.value AS v
    FROM (SELECT _id, topic_name, unnest(map_entries(till_offset)) AS e FROM offset_control)
    WHERE e.value >= 0
), firsts AS (
    SELECT topic, "partition" AS p, min("offset") AS first_offset FROM topic_messages GROUP BY 1, 2
)
SELECT _id, cursors.p AS "partition", v + 1 AS start_offset, first_offset,
       first_offset - (v + 1) AS skipped_offsets
FROM cursors JOIN firsts ON firsts.topic = cursors.topic_name AND firsts.p = cursors.p
WHERE v + 1 < first_offset
