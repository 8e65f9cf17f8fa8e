-- Periods of equal addresses per key, ended by another address or a deletion.
WITH checked AS (
    SELECT key, "timestamp" AS ts, "partition" AS p, "offset" AS o, value, try(decode(value)) AS text
    FROM topic_messages WHERE topic = 'cust.address.v1' AND key IS NOT NULL
), states AS (
    SELECT key, ts, value IS NULL AS gone,
           CASE WHEN json_type(text, '$.addressLine1') = 'VARCHAR' THEN text->>'$.addressLine1' END AS a,
           CASE WHEN json_type(text, '$.city') = 'VARCHAR' THEN text->>'$.city' END AS c,
           CASE WHEN json_type(text, '$.postCode') = 'VARCHAR' THEN text->>'$.postCode' END AS z
    FROM checked
    WHERE value IS NULL OR CASE WHEN json_valid(text) THEN json_type(text) = 'OBJECT' END
    QUALIFY row_number() OVER (PARTITION BY key, ts ORDER BY p DESC, o DESC) = 1
), changes AS (
    SELECT * FROM states
    WINDOW w AS (PARTITION BY key ORDER BY ts)
    QUALIFY row_number() OVER w = 1 OR (gone, a, c, z) IS DISTINCT FROM
        (lag(gone) OVER w, lag(a) OVER w, lag(c) OVER w, lag(z) OVER w)
), periods AS (
    SELECT *, lead(ts) OVER (PARTITION BY key ORDER BY ts) AS until FROM changes
)
SELECT decode(key) AS user_key, ts AS valid_from, until AS valid_to, a AS "addressLine1", c AS city, z AS "postCode"
FROM periods WHERE NOT gone
