"""Predefined queries that run the jobs on a directory of sales tables.

Every query takes ``(spark, data_dir)`` and returns a DataFrame. The input is read-only; a query
that needs its own tables creates a new lakehouse in the shared scratch directory.
The ``*_sql`` modules provide equivalent DuckDB SQL, which the tests use as a reference.
"""
