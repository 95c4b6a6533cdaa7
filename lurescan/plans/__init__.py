"""Predefined analyses of a data directory. Each plan takes ``(spark, data_dir)`` and returns a DataFrame.

Plans that run a batch or streaming job give it a new directory under ``spark.checkpoint.dir`` and return its output.
Each ``<name>_sql`` module holds the DuckDB reference queries that the plans in ``<name>`` are tested against.
"""
