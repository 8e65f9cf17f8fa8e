-- Rows a 15-day purge as of 2026-11-01 would delete, per topic and processing date.
SELECT topic, CAST(timezone('UTC', processed_timestamp) AS DATE) AS processed_date,
       count(*) AS rows, min(processed_timestamp) AS first_processed,
       max(processed_timestamp) AS last_processed
FROM raw_landing
WHERE CAST(timezone('UTC', processed_timestamp) AS DATE) <= DATE '2026-11-01' - INTERVAL 15 DAY
GROUP BY 1, 2
