"""Jobs: operators composed over the tables of a dataset folder or a lake.

Read-side jobs take ``(spark, tables_dir)`` and read the named Parquet
tables of that folder.  Jobs that write (ingest, raw table maintenance,
upserts, publishing, acknowledgements) take explicit storage locations.
"""
