-- Documents whose lang equals de exactly.
SELECT * FROM doc_collection WHERE lang = 'de'
