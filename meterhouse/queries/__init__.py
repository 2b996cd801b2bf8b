"""Predefined queries over a landing folder. Each takes ``(spark, data_dir)`` and returns a DataFrame.

They need no existing warehouse, which makes them useful for ad hoc analysis and trial runs. A query that
runs a job uses a new warehouse under ``spark.checkpoint.dir``; the landing folder is never modified.
To query a live warehouse instead, pass a ``LiveSource`` as ``data_dir``.
"""
