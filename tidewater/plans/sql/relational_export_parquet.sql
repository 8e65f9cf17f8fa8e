-- The staff table as read back from its Parquet export.
SELECT * FROM workers
