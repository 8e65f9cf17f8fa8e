-- The latest address message of an order's user at or before the order's first message.
WITH checked AS (
    SELECT topic, key, "timestamp" AS ts, "partition" AS p, "offset" AS o, value IS NULL AS gone, try(decode(value)) AS text
    FROM topic_messages WHERE topic IN ('orders_eu', 'cust.address.v1')
), parsed AS (
    SELECT *, CASE WHEN json_valid(text) THEN CAST(text AS JSON) END AS j FROM checked
    WHERE gone OR CASE WHEN json_valid(text) THEN json_type(text) = 'OBJECT' END
), orders AS (
    SELECT j->>'$.orderId' AS order_id, ts,
           CASE WHEN json_type(j, '$.userId') IN ('UBIGINT', 'BIGINT') THEN TRY_CAST(j->>'$.userId' AS BIGINT) END AS user_id
    FROM parsed
    WHERE topic = 'orders_eu' AND json_type(j, '$.orderId') = 'VARCHAR' AND trim(j->>'$.orderId', E' \t\n\r') <> ''
    QUALIFY row_number() OVER (PARTITION BY j->>'$.orderId' ORDER BY ts, p, o) = 1
), addresses AS (
    SELECT try(decode(key)) AS user_key, ts, p, o, gone,
           CASE WHEN json_type(j, '$.addressLine1') = 'VARCHAR' THEN j->>'$.addressLine1' END AS a,
           CASE WHEN json_type(j, '$.city') = 'VARCHAR' THEN j->>'$.city' END AS c,
           CASE WHEN json_type(j, '$.postCode') = 'VARCHAR' THEN j->>'$.postCode' END AS z
    FROM parsed WHERE topic = 'cust.address.v1'
), applied AS (
    SELECT order_id, a.* FROM orders JOIN addresses a ON user_key = CAST(user_id AS VARCHAR) AND a.ts <= orders.ts
    QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY a.ts DESC, p DESC, o DESC) = 1
)
SELECT o.order_id, o.user_id, o.ts AS ordered_at, a AS "addressLine1", c AS city, z AS "postCode", x.ts AS address_sent_at
FROM orders o LEFT JOIN applied x ON x.order_id = o.order_id AND NOT gone
