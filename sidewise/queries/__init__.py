"""Predefined reports and jobs over a directory of Parquet tables.

Each query is a function that takes ``(spark, data_dir)`` and returns a DataFrame. Queries that
write files or tables use a new directory under ``spark.checkpoint.dir``.

Each module has a companion ``<area>_sql`` module with independent DuckDB reference implementations
of the queries that can be expressed in SQL. The tests compare their results.
"""
