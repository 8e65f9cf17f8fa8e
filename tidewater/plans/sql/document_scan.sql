-- Every stored document, unchanged.
SELECT * FROM doc_collection
