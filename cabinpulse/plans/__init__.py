"""Batch jobs on the passenger survey. Each takes ``(spark, data_dir)`` and returns a DataFrame.

An ``x_sql`` module provides DuckDB reference queries for testing the exact jobs in module ``x``.
"""
