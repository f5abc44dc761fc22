"""Batch jobs and reports.

Each takes a SparkSession and the input table directory, and returns a DataFrame. Jobs that write
results also take an ``output`` directory. The ``*_sql`` modules contain equivalent DuckDB
reference queries, which the tests use to verify the jobs.
"""
