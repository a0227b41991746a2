"""Incremental ingest of landed log files and streaming versions of the jobs."""
