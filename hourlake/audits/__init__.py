"""Read-only data quality checks for each stage: log records, the topic and the lake."""
