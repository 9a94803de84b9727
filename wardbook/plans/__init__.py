"""Named queries: predefined plans that take a Spark session and a directory of Parquet tables.

Each query is a function ``(spark, data_dir) -> DataFrame`` that never modifies ``data_dir``. Queries
that load, publish or stream write to a scratch directory and return the data written there. Queries
that only read stored tables also accept a warehouse directory.

``sql/`` contains equivalent DuckDB queries, which the tests use as reference implementations.
"""
