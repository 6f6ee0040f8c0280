"""Predefined queries. Each takes ``(spark, data_dir)``, reads Parquet tables from ``data_dir`` and returns a DataFrame.

Queries that persist tables also take an ``out_dir``. Rerunning with the same ``out_dir`` updates its tables
without duplicating records. If it is omitted, they use a new directory under ``spark.checkpoint.dir``.

The ``sql`` directory contains DuckDB SQL reference implementations of most queries, which the tests compare against.
"""
