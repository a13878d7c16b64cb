"""Defaults shared by the registered jobs.

Jobs that work on one landed batch take it as ``(source, ingest_id)``; when
none is given they take the most recent batch. Jobs that stamp processing
times take ``as_of``; when none is given they use 00:00 UTC of the day after
the most recent batch, so a rerun over the same tables gives the same result.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession

from shopflow.sources import landing
from shopflow.sources.tables import read_table


def lines(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "landing_records")


def batch_or_latest(lines_df: DataFrame, source: str | None, ingest_id: str | None) -> tuple[str, str]:
    if source is not None and ingest_id is not None:
        return source, ingest_id
    s, i = landing.latest_batch(lines_df if source is None else lines_df.where(lines_df.source == source))
    return source or s, ingest_id or i


def default_as_of(lines_df: DataFrame) -> _dt.datetime:
    """00:00 UTC of the day after the most recent landed batch."""
    _, ingest_id = landing.latest_batch(lines_df)
    day = _dt.datetime.strptime(ingest_id, "%Y%m%d").replace(tzinfo=_dt.timezone.utc)
    return day + _dt.timedelta(days=1)
