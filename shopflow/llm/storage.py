"""Intermediate results kept as tables in the session's shared folder."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopflow.session import work_dir


def stored(df: DataFrame, purpose: str) -> DataFrame:
    """``df`` written once as Parquet and read back.

    Later steps then start from files that every executor can read, so a lost
    executor costs a re-read and not a recomputation.
    """
    path = work_dir(df.sparkSession, purpose)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def small_side(ids: DataFrame, rows: int = 1_000_000) -> DataFrame:
    """``ids``, a narrow side of a join, marked for broadcast if it has at most ``rows`` rows.

    The wide other side then stays where it is. A larger table is joined by a shuffle.
    """
    return F.broadcast(ids) if ids.limit(rows + 1).count() <= rows else ids
