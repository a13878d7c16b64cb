"""Stored tables: one Parquet data set per table name under a root folder.

``scan_table`` loads any stored batch or table by path and format. Filters and
projections applied afterwards reach the Parquet scan (pushed filters, pruned
read schema), so callers select what they need and filter early.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """The table ``name`` stored under ``root``."""
    return spark.read.parquet(table_path(root, name))


def scan_table(spark: SparkSession, path: str, fmt: str = "parquet", schema: str | None = None) -> DataFrame:
    """A stored batch or table at any Hadoop path; Parquet by default."""
    reader = spark.read.format(fmt)
    if schema is not None:
        reader = reader.schema(schema)
    return reader.load(path)


def _file_system(spark: SparkSession, path: str):
    target = spark._jvm.org.apache.hadoop.fs.Path(path)
    return target.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), target


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder is at ``path``. Storage errors are raised, not taken for absence."""
    system, target = _file_system(spark, path)
    return system.exists(target)


def folder_names(spark: SparkSession, path: str) -> list[str]:
    """Names right under a folder, sorted; none when it is absent. Files further down are not listed."""
    system, target = _file_system(spark, path)
    return sorted(f.getPath().getName() for f in system.listStatus(target)) if system.exists(target) else []
