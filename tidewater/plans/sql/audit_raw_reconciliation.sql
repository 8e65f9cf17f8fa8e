-- Reported against still-present raw messages for every recorded run.
WITH runs AS (
    SELECT DISTINCT * FROM audit_runs WHERE raw_table_name IS NOT NULL
), ranges AS (
    SELECT job_id, batch_ctrl_key, job_start_time, topic_name,
           TRY_CAST(e.key AS INTEGER) AS p, e.value AS lo, till_offset[e.key] AS hi
    FROM (SELECT *, unnest(map_entries(from_offset)) AS e FROM runs)
), raw AS (
    SELECT DISTINCT topic, "partition", TRY_CAST("offset" AS BIGINT) AS o
    FROM raw_landing WHERE TRY_CAST("offset" AS BIGINT) IS NOT NULL
), found AS (
    SELECT ranges.job_id, ranges.batch_ctrl_key, ranges.job_start_time, count(*) AS n
    FROM ranges JOIN raw ON raw.topic = ranges.topic_name AND raw."partition" = ranges.p
                        AND raw.o BETWEEN ranges.lo AND ranges.hi
    GROUP BY 1, 2, 3
)
SELECT runs.job_id, runs.batch_ctrl_key, runs.job_start_time, kafka_data_count AS reported,
       coalesce(n, 0) AS found_in_raw, kafka_data_count - coalesce(n, 0) AS difference
FROM runs LEFT JOIN found USING (job_id, batch_ctrl_key, job_start_time)
