-- One row per control and key of its committed offset map.
SELECT _id, topic_name, product_grp, TRY_CAST(e.key AS INTEGER) AS "partition",
       e.value AS till_offset, from_offset[e.key] AS from_offset,
       last_processed_offset[e.key] AS last_processed_offset
FROM (SELECT *, unnest(map_entries(till_offset)) AS e FROM offset_control)
