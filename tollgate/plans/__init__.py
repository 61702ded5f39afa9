"""Runnable jobs: each takes ``(spark, tables_dir)`` and returns a DataFrame.

A job reads the input tables from ``tables_dir`` (one Parquet dataset per
table name), runs the operators and returns the result. Jobs with side
effects (keyed tables, logs, dead letters) write under the session's shared
work folder and return what they wrote.
"""
