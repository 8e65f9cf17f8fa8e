-- Newest stock of every warehouse against what newest order messages of the last 14 days ask for.
WITH checked AS (
    SELECT topic, "timestamp" AS ts, "partition" AS p, "offset" AS o, try(decode(value)) AS text
    FROM topic_messages WHERE topic IN ('inventory_snapshots', 'orders_eu')
), parsed AS (
    SELECT topic, ts, p, o, CAST(text AS JSON) AS j FROM checked
    WHERE CASE WHEN json_valid(text) THEN json_type(text) = 'OBJECT' END
), reports AS (
    SELECT j->'$.skus' AS items FROM parsed WHERE topic = 'inventory_snapshots' AND json_type(j, '$.warehouse') = 'VARCHAR'
    QUALIFY row_number() OVER (PARTITION BY j->>'$.warehouse' ORDER BY ts DESC, p DESC, o DESC) = 1
), newest_orders AS (
    SELECT ts, j FROM parsed WHERE topic = 'orders_eu' AND json_type(j, '$.orderId') = 'VARCHAR'
    QUALIFY row_number() OVER (PARTITION BY j->>'$.orderId' ORDER BY ts DESC, p DESC, o DESC) = 1
), orders AS (
    SELECT j->'$.lines' AS items FROM newest_orders
    WHERE ts >= TIMESTAMPTZ '2026-10-18 00:00:00+00' AND ts < TIMESTAMPTZ '2026-11-01 00:00:00+00'
      AND CASE WHEN json_type(j, '$.status') = 'VARCHAR'
               THEN lower(trim(j->>'$.status', E' \t\n\r')) <> 'cancelled' ELSE true END
), elements AS (
    SELECT true AS stocked, unnest(CAST(items AS JSON[])) AS e FROM reports WHERE json_type(items) = 'ARRAY'
    UNION ALL
    SELECT false, unnest(CAST(items AS JSON[])) FROM orders WHERE json_type(items) = 'ARRAY'
), counted AS (
    SELECT stocked, e->>'$.sku' AS sku, CAST(e->>'$.qty' AS BIGINT) AS qty FROM elements
    WHERE json_type(e, '$.sku') = 'VARCHAR' AND json_type(e, '$.qty') IN ('UBIGINT', 'BIGINT')
), summed AS (
    SELECT sku, CAST(coalesce(sum(qty) FILTER (stocked), 0) AS BIGINT) AS stock,
           CAST(coalesce(sum(qty) FILTER (NOT stocked), 0) AS BIGINT) AS ordered
    FROM counted GROUP BY sku
)
SELECT sku, stock, ordered, CASE WHEN ordered <> 0 THEN stock * 14.0 / ordered END AS days_left FROM summed
