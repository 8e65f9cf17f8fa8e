-- Runs, landed messages, partitions touched and last run per control and UTC day.
WITH runs AS (
    SELECT DISTINCT * FROM audit_runs
), totals AS (
    SELECT batch_ctrl_key, CAST(timezone('UTC', job_start_time) AS DATE) AS day,
           count(*) AS runs, CAST(sum(kafka_data_count) AS BIGINT) AS messages,
           max(job_start_time) AS last_run
    FROM runs GROUP BY 1, 2
), touched AS (
    SELECT batch_ctrl_key, day, count(DISTINCT p) AS partitions
    FROM (SELECT batch_ctrl_key, CAST(timezone('UTC', job_start_time) AS DATE) AS day,
                 unnest(map_keys(till_offset)) AS p
          FROM runs)
    GROUP BY 1, 2
)
SELECT totals.batch_ctrl_key, totals.day, runs, messages,
       coalesce(partitions, 0) AS partitions, last_run
FROM totals LEFT JOIN touched USING (batch_ctrl_key, day)
