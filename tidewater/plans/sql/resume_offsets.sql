-- Next start offset per control and partition (map keys and log partitions).
WITH keyed AS (
    SELECT _id, TRY_CAST(e.key AS INTEGER) AS p, e.value AS stored
    FROM (SELECT _id, unnest(map_entries(till_offset)) AS e FROM offset_control)
), seen AS (
    SELECT DISTINCT c._id, m."partition" AS p
    FROM offset_control c JOIN topic_messages m ON m.topic = c.topic_name
), everything AS (
    SELECT coalesce(keyed._id, seen._id) AS _id, coalesce(keyed.p, seen.p) AS p, keyed.stored
    FROM keyed FULL OUTER JOIN seen ON keyed._id = seen._id AND keyed.p = seen.p
)
SELECT _id, p AS "partition", stored AS stored_offset,
       CASE WHEN stored >= 0 THEN stored + 1 ELSE -2 END AS start_offset
FROM everything
