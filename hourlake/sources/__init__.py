"""Readers for log files, topics, lookup files and Parquet tables, all with explicit schemas."""
