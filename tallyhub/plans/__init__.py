"""Batch jobs: each reads input tables, applies operators, then publishes and returns its result.

A job takes ``(spark, data_dir)``. Jobs that write also take ``store_dir``, which defaults to a new
store under ``spark.checkpoint.dir``. Each module has a companion ``*_sql.py`` with a reference
implementation in plain DuckDB SQL, and the tests compare their results.
"""
