"""stagehand: run-date driven table transfers and monthly-shard loads on Spark.

Reads SQL results from JDBC databases or the Spark catalog, fills queries and
table names from a run date, resolves month-sharded tables with live-table
fallback and backfill, coerces types for older Parquet readers, and writes
JDBC or partitioned warehouse tables, all as DataFrame operations.
"""

__version__ = "0.1.0"
