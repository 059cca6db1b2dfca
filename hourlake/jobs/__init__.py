"""Batch jobs that write data: publishing, loading, recovery, maintenance and derived tables."""
