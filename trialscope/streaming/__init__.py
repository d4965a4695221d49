"""Structured Streaming jobs: continuous ingest, counts, de-duplication and upserts."""
