-- Committed cursor against log end per control and log partition.
WITH m AS (
    SELECT DISTINCT topic, "partition", "offset" FROM topic_messages
), cp AS (
    SELECT DISTINCT c._id, m.topic, m."partition",
           CASE WHEN c.till_offset[CAST(m."partition" AS VARCHAR)] >= 0
                THEN c.till_offset[CAST(m."partition" AS VARCHAR)] END AS committed_offset
    FROM offset_control c JOIN m ON m.topic = c.topic_name
)
SELECT cp._id, cp."partition", committed_offset,
       max(m."offset") AS log_end_offset,
       max(m."offset") - committed_offset AS offset_lag,
       count(*) FILTER (WHERE committed_offset IS NULL OR m."offset" > committed_offset) AS pending_messages
FROM cp JOIN m ON m.topic = cp.topic AND m."partition" = cp."partition"
GROUP BY 1, 2, 3
