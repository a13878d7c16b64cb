"""Versioned tables written by streaming micro-batches.

A micro-batch with id ``n`` reads the latest version written before ``n`` and
writes version ``n`` (zero-padded, so names sort by id), replacing only that
version. When a micro-batch is replayed after a failure it reads the same
input version and rewrites the same output version, so the replay is
harmless; the streaming checkpoint records which micro-batches committed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shopflow.sources import sinks as SK


def epoch_version(epoch_id: int, label: str = "") -> str:
    """A micro-batch's version name; ``label`` says what was merged last."""
    return f"{epoch_id:012d}_{label}" if label else f"{epoch_id:012d}"


def read_before(spark: SparkSession, table_root: str, epoch_id: int) -> DataFrame | None:
    """The latest version written by a micro-batch before ``epoch_id``, or None."""
    path = SK.latest_version(spark, table_root, before=epoch_version(epoch_id))
    return spark.read.parquet(path) if path else None


def read_latest(spark: SparkSession, table_root: str) -> DataFrame | None:
    path = SK.latest_version(spark, table_root)
    return spark.read.parquet(path) if path else None


def replace_rows(previous: DataFrame | None, updates: DataFrame, key: list[str]) -> DataFrame:
    """The previous table with the rows of ``updates`` replacing theirs by key."""
    if previous is None:
        return updates
    return previous.join(updates.select(*key), key, "left_anti").unionByName(updates)
