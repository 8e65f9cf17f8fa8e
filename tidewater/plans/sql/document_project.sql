-- Every document without its identifier.
SELECT title, description, tags, viewers, created_at, lang, author FROM doc_collection
