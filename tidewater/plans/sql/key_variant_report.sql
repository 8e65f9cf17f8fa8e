-- Normal forms (stripped, lower case) of keys with two or more raw spellings.
WITH positions AS (
    SELECT DISTINCT topic, "partition", "offset", key FROM topic_messages WHERE key IS NOT NULL
), normal AS (
    SELECT topic, key, lower(regexp_replace(decode(key), '^\s+|\s+$', '', 'g')) AS normal_key
    FROM positions
)
SELECT topic, normal_key, count(DISTINCT key) AS variants, count(*) AS messages
FROM normal
GROUP BY topic, normal_key
HAVING count(DISTINCT key) >= 2
