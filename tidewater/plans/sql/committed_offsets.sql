-- The control document of topic orders_eu and group ETL, matched on its fields.
SELECT * FROM offset_control WHERE topic_name = 'orders_eu' AND product_grp = 'ETL'
