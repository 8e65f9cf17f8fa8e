-- All documents and those with lang fr.
SELECT count(*) AS documents, count(*) FILTER (WHERE lang = 'fr') AS matching FROM doc_collection
