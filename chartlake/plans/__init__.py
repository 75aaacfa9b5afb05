"""Predefined jobs: each takes a SparkSession and the source data directory, and returns a DataFrame.

Jobs that write tables take a ``target`` path, which defaults to a new directory under
``spark.checkpoint.dir``. Where a job can be expressed in SQL, ``sql/<job>.sql`` holds a DuckDB
reference query, and the tests compare the job's output against it.
"""
