"""Shared test utilities: fixtures, row builders and result comparison helpers."""
