"""Whole jobs: batch queries over tables, file-to-file jobs, ingestion and incremental state."""
