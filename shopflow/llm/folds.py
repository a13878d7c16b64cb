"""Which labelled documents are learned from, and which are held out."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shopflow.sources.tables import read_table


def remainder(id_col: str, folds: int) -> Column:
    """The fold of a document: CRC-32 of its id as text, modulo ``folds``."""
    return F.crc32(F.col(id_col).cast("string").cast("binary")) % folds


def known_labels(spark: SparkSession, tables: str) -> DataFrame:
    """The stored labels of documents outside fold 1 of 3, which is held out for measuring."""
    return read_table(spark, tables, "labels").where(remainder("doc_id", 3) != 1)
