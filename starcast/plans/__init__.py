"""End-to-end jobs composed from the operators.

``rating_jobs`` reads and writes text files. Every other job takes a SparkSession and the input table
directory, and returns its result. Jobs that also write data accept an ``output`` path, which
defaults to a new directory under ``spark.checkpoint.dir``.

The ``*_sql`` modules contain equivalent DuckDB queries, which the tests use as reference implementations.
"""
