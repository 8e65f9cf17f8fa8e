-- Overlaps and gaps between successive audited runs of each control partition.
WITH runs AS (
    SELECT DISTINCT * FROM audit_runs
), ranges AS (
    SELECT batch_ctrl_key, job_id, job_start_time, TRY_CAST(e.key AS INTEGER) AS "partition",
           e.value AS from_offset, till_offset[e.key] AS till_offset
    FROM (SELECT *, unnest(map_entries(from_offset)) AS e FROM runs)
), paired AS (
    SELECT *, max(till_offset) OVER (PARTITION BY batch_ctrl_key, "partition"
                                     ORDER BY job_start_time, job_id, from_offset, till_offset NULLS FIRST
                                     ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS previous_till_offset
    FROM ranges
)
SELECT batch_ctrl_key, "partition", job_id, job_start_time, previous_till_offset, from_offset,
       CASE WHEN from_offset < previous_till_offset + 1 THEN 'overlap' ELSE 'gap' END AS status,
       abs(from_offset - (previous_till_offset + 1)) AS offsets
FROM paired
WHERE from_offset <> previous_till_offset + 1
