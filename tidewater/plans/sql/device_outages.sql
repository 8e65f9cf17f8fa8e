-- More than a day between successive readings of a device, or from its last one to the first of November.
WITH checked AS (
    SELECT "timestamp" AS ts, "partition" AS p, "offset" AS o, try(decode(value)) AS text
    FROM topic_messages WHERE topic = 'device.telemetry'
), parsed AS (
    SELECT ts, p, o, CAST(text AS JSON) AS j FROM checked
    WHERE CASE WHEN json_valid(text) THEN json_type(text) = 'OBJECT' END
), readings AS (
    SELECT lower(trim(j->>'$.deviceId', E' \t\n\r')) AS device_id, ts,
           CASE WHEN json_type(j, '$.battery') IN ('UBIGINT', 'BIGINT', 'DOUBLE') THEN CAST(j->>'$.battery' AS DOUBLE) END AS battery
    FROM parsed WHERE json_type(j, '$.deviceId') = 'VARCHAR' AND trim(j->>'$.deviceId', E' \t\n\r') <> ''
    QUALIFY row_number() OVER (PARTITION BY lower(trim(j->>'$.deviceId', E' \t\n\r')), ts ORDER BY p DESC, o DESC) = 1
), pairs AS (
    SELECT *, lead(ts) OVER (PARTITION BY device_id ORDER BY ts) AS until FROM readings
), silences AS (
    SELECT *, epoch_us(coalesce(until, TIMESTAMPTZ '2026-11-01 00:00:00+00')) - epoch_us(ts) AS silent FROM pairs
)
SELECT device_id, ts AS silent_from, until AS silent_until, silent // 1000000 AS silent_seconds, battery
FROM silences WHERE silent > 86400000000
