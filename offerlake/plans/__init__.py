"""Batch jobs and reports.

Each module provides DataFrame transformations, and jobs of the form ``job(spark, data_dir, ...)``
that run them on a directory of tables. The matching ``_sql`` module holds equivalent DuckDB
reference queries, which the tests compare with the job output.
"""
