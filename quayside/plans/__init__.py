"""Batch jobs and reports, one package per domain.

Each package implements its logic as functions of DataFrames and paths. Its ``queries`` module wraps them as
``(spark, data_dir)`` functions over a directory of tables, each next to the DuckDB reference query used in tests.
"""
