"""Spark jobs. Each takes a session and a data directory and returns its main result as a DataFrame.

Jobs that write output take an ``output_dir``, which defaults to a new directory under
``spark.checkpoint.dir``. Each companion ``*_sql`` module holds equivalent DuckDB queries, which the
tests use as a reference for the job results.
"""
