-- Control documents rebuilt from the audit records of their runs.
WITH runs AS (
    SELECT *, job_start_time = max(job_start_time) OVER (PARTITION BY batch_ctrl_key, topic_name, product_grp) AS newest
    FROM audit_runs
), tills AS (
    SELECT k, t, g, map_from_entries(list({'k': e, 'v': o})) AS m FROM (
        SELECT batch_ctrl_key AS k, topic_name AS t, product_grp AS g, x.e.key AS e, max(x.e.value) AS o
        FROM runs, (SELECT unnest(map_entries(till_offset)) AS e) x
        WHERE x.e.value IS NOT NULL GROUP BY ALL
    ) GROUP BY ALL
), froms AS (
    SELECT k, t, g, map_from_entries(list({'k': e, 'v': o})) AS m FROM (
        SELECT batch_ctrl_key AS k, topic_name AS t, product_grp AS g, x.e.key AS e, min(x.e.value) AS o
        FROM runs, (SELECT unnest(map_entries(from_offset)) AS e) x
        WHERE newest AND x.e.value IS NOT NULL GROUP BY ALL
    ) GROUP BY ALL
), settings AS (
    SELECT batch_ctrl_key AS k, topic_name AS t, product_grp AS g, max(kafka_update_timestamp) AS ts,
           first(raw_table_name ORDER BY job_start_time DESC, raw_table_name)
               FILTER (raw_table_name IS NOT NULL) AS name,
           first(raw_table_path ORDER BY job_start_time DESC, raw_table_path)
               FILTER (raw_table_path IS NOT NULL) AS path
    FROM runs GROUP BY ALL
)
SELECT s.k AS _id, s.t AS topic_name, s.g AS product_grp, coalesce(f.m, MAP {}) AS from_offset,
       coalesce(u.m, MAP {}) AS till_offset, name AS raw_table_name, path AS raw_table_path,
       ts AS kafka_update_timestamp
FROM settings s
LEFT JOIN tills u ON (s.k, s.t, s.g) = (u.k, u.t, u.g)
LEFT JOIN froms f ON (s.k, s.t, s.g) = (f.k, f.t, f.g)
