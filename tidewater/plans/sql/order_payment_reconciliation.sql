-- Captured payments against the amount of each order named anywhere.
WITH parsed AS (
    SELECT topic, "timestamp" AS ts, "partition" AS p, "offset" AS o, CAST(text AS JSON) AS j FROM (
        SELECT *, try(decode(value)) AS text FROM topic_messages WHERE topic IN ('orders_eu', 'payments')
    ) WHERE CASE WHEN json_valid(text) THEN json_type(text) = 'OBJECT' END
), typed AS (
    SELECT topic, ts, p, o,
           CASE WHEN json_type(j, '$.orderId') = 'VARCHAR' THEN j->>'$.orderId' END AS order_id,
           CASE WHEN json_type(j, '$.paymentId') = 'VARCHAR' THEN j->>'$.paymentId' END AS payment_id,
           CASE WHEN json_type(j, '$.status') = 'VARCHAR' THEN j->>'$.status' END AS status,
           CASE WHEN json_type(j, '$.amount') IN ('UBIGINT', 'BIGINT', 'DOUBLE')
                THEN CAST(round(CAST(j->>'$.amount' AS DECIMAL(28, 10)), 2) AS DECIMAL(12, 2)) END AS amount
    FROM parsed
), orders AS (
    SELECT * FROM typed WHERE topic = 'orders_eu' AND order_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY ts DESC, p DESC, o DESC) = 1
), payments AS (
    SELECT * FROM typed WHERE topic = 'payments' AND payment_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY payment_id ORDER BY ts DESC, p DESC, o DESC) = 1
), paid AS (
    SELECT order_id, count(*) AS n, sum(amount) FILTER (lower(trim(status, E' \t\n\r')) = 'captured') AS total
    FROM payments WHERE order_id IS NOT NULL GROUP BY 1
)
SELECT coalesce(a.order_id, b.order_id) AS order_id, a.status AS order_status, a.amount AS order_amount,
       coalesce(n, 0) AS payments, CAST(coalesce(total, 0) AS DECIMAL(22, 2)) AS paid_amount,
       CAST(coalesce(total, 0) - a.amount AS DECIMAL(22, 2)) AS difference
FROM orders a FULL JOIN paid b ON a.order_id = b.order_id
