-- Audit record of the run landing orders_eu_ETL's pending batch at 2026-11-01.
WITH k AS (
    SELECT * FROM offset_control WHERE _id = 'orders_eu_ETL'
), cursors AS (
    SELECT e.key AS pk, e.value AS v FROM (SELECT unnest(map_entries(till_offset)) AS e FROM k)
), batch AS (
    SELECT DISTINCT m."partition", m."offset"
    FROM topic_messages m JOIN k ON m.topic = k.topic_name
    LEFT JOIN cursors ON cursors.pk = CAST(m."partition" AS VARCHAR)
    WHERE cursors.v IS NULL OR cursors.v < 0 OR m."offset" > cursors.v
), ranges AS (
    SELECT CAST("partition" AS VARCHAR) AS pk, min("offset") AS lo, max("offset") AS hi, count(*) AS n
    FROM batch GROUP BY "partition"
)
SELECT '20261101000000' AS job_id, TIMESTAMPTZ '2026-11-01 00:00:00+00' AS job_start_time,
       _id AS batch_ctrl_key, topic_name, product_grp,
       [{'name': 'workflow', 'value': 'raw_ingest_etl'},
        {'name': 'topic_name', 'value': topic_name},
        {'name': 'product_grp', 'value': product_grp}] AS attributes,
       (SELECT map_from_entries(list({'k': pk, 'v': lo})) FROM ranges) AS from_offset,
       (SELECT map_from_entries(list({'k': pk, 'v': hi})) FROM ranges) AS till_offset,
       TIMESTAMPTZ '2026-11-01 00:00:00+00' AS kafka_update_timestamp,
       raw_table_name, raw_table_path,
       (SELECT CAST(sum(n) AS BIGINT) FROM ranges) AS kafka_data_count
FROM k
WHERE (SELECT count(*) FROM ranges) > 0
