-- Payload status and reason of every distinct message.
WITH positions AS (
    SELECT DISTINCT topic, "partition", "offset", value FROM topic_messages
), checked AS (
    SELECT *, try(decode(value)) AS text FROM positions
)
SELECT topic, "partition", "offset",
       CASE WHEN value IS NULL THEN 'tombstone'
            WHEN octet_length(value) > 0 AND text IS NOT NULL AND json_valid(text)
                 AND json_type(text) = 'OBJECT' THEN 'valid'
            ELSE 'invalid' END AS status,
       CASE WHEN value IS NULL THEN NULL
            WHEN octet_length(value) = 0 THEN 'empty'
            WHEN text IS NULL THEN 'not_utf8'
            WHEN json_valid(text) AND json_type(text) = 'OBJECT' THEN NULL
            ELSE 'not_json' END AS reason,
       coalesce(octet_length(value), 0) AS value_bytes
FROM checked
