"""Readers and writers: stored tables, sitemaps, landed batches and sinks."""
