-- One message per pending address record on the address topic.
SELECT 'cust.address.v1' AS topic, count(*) AS messages_sent FROM address_changes
