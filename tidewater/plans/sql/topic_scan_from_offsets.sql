-- Messages of orders_eu from the search_idx control's resume offsets.
WITH starts AS (
    SELECT TRY_CAST(e.key AS INTEGER) AS p, e.value + 1 AS start
    FROM (SELECT unnest(map_entries(till_offset)) AS e FROM offset_control
          WHERE topic_name = 'orders_eu' AND product_grp = 'search_idx')
    WHERE e.value >= 0
)
SELECT DISTINCT m.* FROM topic_messages m LEFT JOIN starts ON starts.p = m."partition"
WHERE m.topic = 'orders_eu' AND (starts.start IS NULL OR m."offset" >= starts.start)
