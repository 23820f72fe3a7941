"""Predefined queries over a directory of market tables, each a function of ``(spark, data_dir)``.

Queries that persist output write to a new directory under ``spark.checkpoint.dir`` and return the data read back
from it. Each module has a matching ``*_sql`` module with reference implementations in plain DuckDB SQL; the tests
compare the two.
"""
