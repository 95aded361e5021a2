"""Predefined queries over a standard data directory.

Each query takes ``(spark, data_dir)`` and returns a DataFrame. Any output is written to a new
directory under ``spark.checkpoint.dir``, so the data directory is never modified. Most queries have
a matching ``*_SQL`` constant: the equivalent DuckDB SQL, which the tests use as a reference.
"""
