"""Predefined queries that take ``(spark, data_dir)`` and run against a folder of Parquet tables.

A topic's ``<topic>_sql`` module computes the same results in plain DuckDB SQL, as an
independent reference implementation for tests.
"""
