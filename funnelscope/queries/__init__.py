"""Predefined queries. Each takes ``(spark, data_dir)`` and returns a DataFrame.

Queries run against the tables in ``data_dir`` for the period defined in :mod:`.defaults`. Those
that run a job write its output to a new directory under ``spark.checkpoint.dir``.
"""
