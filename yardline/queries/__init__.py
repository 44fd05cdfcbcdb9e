"""Predefined queries over a directory of raw tables.

Each query takes ``(spark, data_dir)`` and returns a DataFrame. Queries that write data use
a new workspace in the cluster's shared directory. Each module has a companion ``*_sql``
module with equivalent DuckDB SQL where possible; the tests compare their results.
"""
