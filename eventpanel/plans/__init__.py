"""Predefined queries. Each takes a SparkSession and the input data directory, and returns a DataFrame.

Where a query can be expressed in SQL, the matching ``*_sql`` module has a DuckDB reference implementation for tests.
"""
