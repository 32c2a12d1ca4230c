"""Readers and writers for Parquet, CSV, JDBC and atomic output directories."""
