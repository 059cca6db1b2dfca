"""DataFrame transformations.

The ingestion operators (``log_scan``, ``normalize``, ``wire`` and ``etl``) are stateless and do not
shuffle, so the same code works for batch and streaming jobs.
"""
