"""Time stamps written as text in UTC, whatever the session time zone.

Crawl and processing times are stored as ``yyyy-MM-dd HH:mm:ss`` text and batch
ids as ``yyyyMMdd``. ``date_format`` renders in the session time zone, so
instants are first shifted with ``to_utc_timestamp(ts, current_timezone())``.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column
from pyspark.sql import functions as F

TEXT_FORMAT = "yyyy-MM-dd HH:mm:ss"
BATCH_FORMAT = "yyyyMMdd"


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def _utc_wall(ts: Column | str) -> Column:
    return F.to_utc_timestamp(_c(ts), F.current_timezone())


def utc_text(ts: Column | str, fmt: str = TEXT_FORMAT) -> Column:
    """Render an instant as UTC wall-clock text."""
    return F.date_format(_utc_wall(ts), fmt)


def utc_date(ts: Column | str) -> Column:
    """The UTC calendar date of an instant."""
    return F.to_date(_utc_wall(ts))


def batch_id_of(ts: Column | str) -> Column:
    """Batch id ``yyyyMMdd`` of the UTC date of an instant."""
    return utc_text(ts, BATCH_FORMAT)


def date_from_text(col: Column | str) -> Column:
    """A ``yyyy-MM-dd`` text as a date; NULL for any other text."""
    c = _c(col)
    return F.when(c.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"), F.try_to_date(c, "yyyy-MM-dd"))


def as_utc(as_of: _dt.datetime | _dt.date | str) -> _dt.datetime:
    """Normalise a Python time argument to an aware UTC datetime.

    Naive datetimes and ``yyyy-MM-dd[ HH:mm:ss]`` strings are taken as UTC.
    """
    if isinstance(as_of, str):
        text = as_of.strip().replace("T", " ")
        as_of = _dt.datetime.fromisoformat(text)
    if isinstance(as_of, _dt.date) and not isinstance(as_of, _dt.datetime):
        as_of = _dt.datetime(as_of.year, as_of.month, as_of.day)
    if as_of.tzinfo is None:
        return as_of.replace(tzinfo=_dt.timezone.utc)
    return as_of.astimezone(_dt.timezone.utc)


def as_of_text(as_of: _dt.datetime | _dt.date | str) -> str:
    """``yyyy-MM-dd HH:mm:ss`` text of a time argument, in UTC."""
    return as_utc(as_of).strftime("%Y-%m-%d %H:%M:%S")


def as_of_batch_id(as_of: _dt.datetime | _dt.date | str) -> str:
    """Batch id ``yyyyMMdd`` of a time argument's UTC date."""
    return as_utc(as_of).strftime("%Y%m%d")


def as_of_literal(as_of: _dt.datetime | _dt.date | str) -> Column:
    """A time argument as a timestamp literal (an instant)."""
    return F.lit(as_utc(as_of)).cast("timestamp")
