"""Predefined queries over a folder of Parquet tables, each a function of ``(spark, data_dir)``.

The tables in ``data_dir`` are never modified. Any tables that a query's job writes go to a new
folder under ``spark.checkpoint.dir``. Each ``*_sql`` module provides DuckDB SQL equivalents of its
sibling module's queries, which the tests use as reference implementations.
"""
