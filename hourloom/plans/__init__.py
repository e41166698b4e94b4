"""Batch jobs that ingest, combine, merge, load and audit the data.

Each module provides up to three layers:

- transformations, which take DataFrames and return a DataFrame;
- jobs, named with a verb, which read and write paths and return a `JobReport`;
- queries, which take `(spark, data_dir)`, read a folder of input tables and return a DataFrame.
  A query that wraps a job runs it in a scratch folder and returns its output.
"""
