-- The document with the smallest identifier.
SELECT * FROM doc_collection ORDER BY _id LIMIT 1
