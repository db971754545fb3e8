"""Queries and jobs over a data directory.

Every entry point takes ``(spark, data_dir)`` and returns a DataFrame. Those that write tables also take
``output_dir``, which defaults to a temporary directory scoped to the application's lifetime. Each ``*_sql``
module holds the DuckDB SQL reference queries that tests use to verify the corresponding Spark module.
"""
