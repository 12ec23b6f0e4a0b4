"""Batch jobs, grouped by domain.

A job over stored tables is a function of ``(spark, tables)``, where ``tables`` is the directory
containing them; thresholds are keyword arguments. ``sql/`` holds an independent DuckDB reference
query for each exact result, used by the tests.
"""
