-- Documents and occurrences per stripped, lower-cased tag.
WITH tags AS (
    SELECT _id, lower(regexp_replace(tag, '^\s+|\s+$', '', 'g')) AS tag
    FROM (SELECT _id, unnest(tags) AS tag FROM doc_collection)
    WHERE tag IS NOT NULL
)
SELECT tag, count(DISTINCT _id) AS documents, count(*) AS occurrences
FROM tags WHERE tag <> '' GROUP BY tag
