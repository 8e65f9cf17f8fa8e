"""tidewater: incremental message ingestion and raw-table analytics on Spark.

The library reads partitioned message topics from committed offsets, lands
them in a raw table partitioned by topic and processing date, keeps per
product-group offset cursors in a control table, tracks downstream consumers
through an acknowledgement log and records an audit row for every run.  It
also publishes tables as JSON messages, queries and upserts document
collections and exports relational tables to Parquet.

Everything is expressed with DataFrames and Spark SQL so that Catalyst plans
the work; see ``README.md`` for the module map.
"""

__all__ = ["__version__"]

__version__ = "0.1.0"
