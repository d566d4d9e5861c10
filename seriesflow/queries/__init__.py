"""Predefined jobs and reports over a directory of Parquet tables.

Every query takes a SparkSession and the data directory and returns a DataFrame. Queries that write
tables or files also take an ``output`` directory, which defaults to a new one under
``spark.checkpoint.dir``. Passing the same directory again reruns or resumes the job.

Each ``<topic>_sql`` module provides DuckDB SQL reference implementations of queries in
``<topic>``, which the tests use to cross-check results.
"""
