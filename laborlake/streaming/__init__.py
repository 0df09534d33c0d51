"""Incremental and streaming variants of the jobs."""
