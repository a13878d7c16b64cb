"""shopflow: e-commerce product catalogues built with PySpark.

Stored sitemaps and product pages become landed JSON-line batches, normalised
batches, and current-state tables (common, per-category, master), in batch or
with Structured Streaming. See ``plans`` for the jobs and ``streaming`` for the
streaming ones.
"""
