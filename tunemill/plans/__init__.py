"""End-to-end batch jobs. Each takes a SparkSession and a directory of input tables and returns a DataFrame.

Jobs that write output also take an ``output_dir``, which defaults to a new directory in the cluster's shared
working directory. The ``*_sql`` modules provide equivalent DuckDB queries as an independent reference for tests.
"""
