-- Start offsets by the original rule: 0 stays 0, anything else gains 1.
SELECT _id, TRY_CAST(e.key AS INTEGER) AS "partition", e.value AS stored_offset,
       CASE WHEN e.value = 0 THEN 0 ELSE e.value + 1 END AS start_offset
FROM (SELECT _id, unnest(map_entries(till_offset)) AS e FROM offset_control)
