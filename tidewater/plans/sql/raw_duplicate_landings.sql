-- Messages landed more than once, with first and last landing time.
SELECT topic, "partition", TRY_CAST("offset" AS BIGINT) AS "offset", count(*) AS landings,
       min(processed_timestamp) AS first_processed, max(processed_timestamp) AS last_processed
FROM raw_landing
WHERE TRY_CAST("offset" AS BIGINT) IS NOT NULL
GROUP BY 1, 2, 3
HAVING count(*) >= 2
