"""Parquet sinks with exactly-once writes: the lake and its supporting tables."""
