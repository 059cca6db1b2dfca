"""Ingest e-commerce action logs into an hourly Parquet lake, maintain it and report on it."""

__version__ = "0.2.0"
