"""Writers: landed JSON lines, batch snapshots, versioned tables.

Without a table format, a table is a folder of versions: each run writes a new
version folder next to the one it reads, so a job never overwrites its own
input. Versions are numbered in the order of writing, and one counts only once its
``_SUCCESS`` marker is there, so a write that broke off is never read. Batches are
partitioned by ``source`` and ``ingest_id`` and written with dynamic partition
overwrite, so rewriting a batch replaces that batch only.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shopflow.sources.tables import folder_names, path_exists

MAX_LINES_PER_FILE = 1000


def write_jsonl(df: DataFrame, path: str, max_records: int = MAX_LINES_PER_FILE, partition_by: tuple[str, ...] = (),
                mode: str = "errorifexists") -> None:
    """UTF-8 JSON lines, at most ``max_records`` per file; NULL fields kept as null."""
    writer = (
        df.write.mode(mode)
        .option("maxRecordsPerFile", max_records)
        .option("ignoreNullFields", "false")
        .option("encoding", "UTF-8")
    )
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.json(path)


def write_text_lines(df: DataFrame, path: str, max_records: int = MAX_LINES_PER_FILE,
                     partition_by: tuple[str, ...] = (), mode: str = "errorifexists") -> None:
    """One text line per row of the single column ``line`` (plus partition columns).

    With ``partition_by``, ``overwrite`` replaces only the partitions written.
    """
    writer = df.write.mode(mode).option("maxRecordsPerFile", max_records).option("partitionOverwriteMode", "dynamic")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.text(path)


def file_line_counts(spark: SparkSession, path: str) -> DataFrame:
    """``(file, records)``: the line count of every file written under ``path``."""
    lines = spark.read.text(path)
    return lines.groupBy(F.col("_metadata.file_path").alias("file")).agg(F.count(F.lit(1)).alias("records"))


def write_batch_snapshot(df: DataFrame, root: str, keys: tuple[str, ...] = ("source", "ingest_id")) -> bool:
    """Store a batch under its key partitions, replacing only those partitions.

    An empty batch writes nothing. Returns True when something was written.
    """
    if df.isEmpty():
        return False
    (
        df.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(*keys)
        .parquet(root)
    )
    return True


def read_batch_snapshot(spark: SparkSession, root: str, schema: T.StructType, source: str, ingest_id: str) -> DataFrame:
    """One stored batch, read with the declared schema (keys stay text)."""
    df = spark.read.schema(schema).parquet(root)
    return df.where((F.col("source") == source) & (F.col("ingest_id") == ingest_id)).select(*schema.fieldNames())


def nullable(schema: T.StructType) -> T.StructType:
    """The schema with every top-level field nullable."""
    return T.StructType([T.StructField(f.name, f.dataType, True, f.metadata) for f in schema.fields])


def create_table_if_absent(spark: SparkSession, schema: T.StructType, path: str) -> bool:
    """Create an empty table with ``schema`` (all top-level fields nullable) unless
    one exists at ``path``. Returns True when it was created."""
    if path_exists(spark, path):
        return False
    spark.createDataFrame([], nullable(schema)).write.mode("ignore").parquet(path)
    return True


def write_csv_overwrite(df: DataFrame, path: str) -> None:
    """Overwrite a headerless CSV data set (a storage check)."""
    df.write.mode("overwrite").csv(path)


def list_versions(spark: SparkSession, table_root: str) -> list[str]:
    """The versions under a versioned table, sorted, unfinished ones included."""
    return [name[2:] for name in folder_names(spark, table_root) if name.startswith("v=")]


def latest_version(spark: SparkSession, table_root: str, before: str | None = None) -> str | None:
    """Path of the last finished version, or of the last one that sorts before ``before``."""
    for version in reversed(list_versions(spark, table_root)):
        path = version_path(table_root, version)
        if (before is None or version < before) and path_exists(spark, f"{path}/_SUCCESS"):
            return path
    return None


def version_path(table_root: str, version: str) -> str:
    return f"{table_root.rstrip('/')}/v={version}"


def write_version(df: DataFrame, table_root: str, version: str) -> str:
    """Write one table version (replacing only that version) and return its path."""
    path = version_path(table_root, version)
    df.write.mode("overwrite").parquet(path)
    return path


def write_next_version(df: DataFrame, table_root: str, label: str) -> str:
    """Write ``df`` as the version after all others, finished or not; return its path.

    The name is a running number and ``label``, which says what the version holds.
    """
    versions = list_versions(df.sparkSession, table_root)
    number = int(versions[-1].split("_")[0]) + 1 if versions else 1
    path = version_path(table_root, f"{number:08d}_{label}")
    df.write.mode("errorifexists").parquet(path)
    return path
