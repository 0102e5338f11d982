"""Predefined queries over a directory of Parquet tables, each a function of ``(spark, data_dir)``.

Queries that write output use a new directory under ``spark.checkpoint.dir`` and never modify ``data_dir``.
Each ``*_sql`` module holds reference DuckDB SQL for the matching query module; the tests compare their results.
"""
