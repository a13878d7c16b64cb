"""Landed crawl batches: JSON lines grouped by storefront and batch id.

The crawler lands one JSON object per product page, in files of at most 1,000
lines under ``source`` and ``ingest_id`` (the crawl day, ``yyyyMMdd``). The same
lines may also be held in a table ``(source, ingest_id, chunk_index, line)``.
Both layouts are read into one frame of lines and parsed with a declared
output schema: each line is parsed once into a VARIANT and every field is read
from it per row, so a batch's schema never depends on its contents.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shopflow.functions import jsonvals as J
from shopflow.operators.boundary import evaluate_once

# Keys of a landed record with a fixed meaning; every other key whose value
# is an object is a specification group.
CORE_KEYS = [
    "url",
    "updated_at",
    "crawled_at",
    "category",
    "product_id",
    "product_name",
    "price_origin",
    "price_present",
    "price",
    "image",
    "description",
    "brand",
    "review",
    "price_valid_ultil",
]

TEXT_KEYS = [
    "url",
    "updated_at",
    "crawled_at",
    "category",
    "product_id",
    "product_name",
    "price_origin",
    "price_present",
]

SPECS_TYPE = "map<string,map<string,string>>"

RAW_SCHEMA_DDL = (
    "url string, updated_at string, crawled_at string, category string, product_id string, "
    "product_name string, price_origin string, price_present string, price double, image string, "
    "description string, brand array<string>, review string, price_valid_ultil string, "
    f"specs {SPECS_TYPE}"
)


def read_landing_table(spark: SparkSession, path: str) -> DataFrame:
    """Lines held in a table ``(source, ingest_id, chunk_index, line)``."""
    return spark.read.parquet(path)


def read_landing_files(spark: SparkSession, root: str, batches: list[tuple[str, str]] | None = None) -> DataFrame:
    """Lines of a landing folder laid out as ``source=.../ingest_id=.../*.json``.

    With ``batches``, pairs of source and batch id, no other folder is listed.
    Partition columns are read as text so that batch ids keep their form.
    """
    return (
        spark.read.option("basePath", root)
        .schema("value string, source string, ingest_id string")
        .text(root if batches is None else [f"{root}/source={s}/ingest_id={i}" for s, i in batches])
        .withColumnRenamed("value", "line")
    )


def batch_lines(lines: DataFrame, source: str, ingest_id: str) -> DataFrame:
    """The lines of one batch; both filters reach the Parquet scan."""
    return lines.where((F.col("source") == source) & (F.col("ingest_id") == ingest_id))


def with_parsed(lines: DataFrame, line_col: str = "line") -> DataFrame:
    """Keep lines holding a JSON object and add their parse as VARIANT ``_v``.

    Each line is parsed once: the test for an object runs on the parsed value.
    Of a key repeated within an object the last value counts.
    """
    lines.sparkSession.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    parsed = evaluate_once(lines.withColumn("_v", J.parse_object(F.col(line_col))))
    return parsed.where(F.col("_v").isNotNull())


def specs_of(v: Column) -> Column:
    """Specification groups: every non-core key whose value is an object."""
    return J.object_members_as_text(v, CORE_KEYS)


def raw_columns(v: Column) -> list[Column]:
    """The typed raw record of a parsed line, in published order."""
    cols = [J.text(v, f"$.{k}").alias(k) for k in TEXT_KEYS]
    cols += [
        J.number(v, "$.price").alias("price"),
        J.json_text(v, "$.image").alias("image"),
        J.text(v, "$.description").alias("description"),
        J.string_list(v, "$.brand").alias("brand"),
        J.json_text(v, "$.review").alias("review"),
        J.text(v, "$.price_valid_ultil").alias("price_valid_ultil"),
        specs_of(v).alias("specs"),
    ]
    return cols


def scan_json_batch(lines: DataFrame) -> DataFrame:
    """Typed raw records of landed lines; lines that are not objects are left out."""
    parsed = with_parsed(lines)
    return parsed.select(*raw_columns(F.col("_v")))


def batches(lines: DataFrame) -> DataFrame:
    """The distinct ``(source, ingest_id)`` pairs of a frame of lines."""
    return lines.select("source", "ingest_id").distinct()


def latest_batch(lines: DataFrame) -> tuple[str, str]:
    """The most recent batch: greatest ``ingest_id``, then greatest source.

    Batches apply in ascending ``(ingest_id, source)``, so this is the batch
    applied last. One aggregate row reaches the driver.
    """
    row = lines.agg(F.max(F.struct("ingest_id", "source")).alias("b")).first()
    if row is None or row["b"] is None:
        raise ValueError("no landed batches")
    return row["b"]["source"], row["b"]["ingest_id"]
