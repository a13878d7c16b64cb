"""Structured Streaming jobs: landed-batch ingest and latest-state views."""
