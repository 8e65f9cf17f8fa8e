-- Every distinct message of topic payments.
SELECT DISTINCT * FROM topic_messages WHERE topic = 'payments'
