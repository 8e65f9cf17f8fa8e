-- Messages sent per topic when every raw envelope is published.
SELECT topic, count(*) AS messages_sent FROM raw_landing GROUP BY topic
