"""Predefined jobs and reports over a directory of input tables.

Each is a function that takes ``(spark, data_dir)`` and returns a DataFrame. Jobs that write output
use a new directory under ``spark.checkpoint.dir`` and return the data read back from it.

Where a result can be expressed in SQL, the ``<NAME>_SQL`` constant next to the function holds a
DuckDB reference query, written for clarity rather than scale. The tests compare the two.
"""
