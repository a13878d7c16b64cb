"""Evaluating expensive columns once when later steps filter on them.

Catalyst pushes a filter below the projection that computes the column it
tests, substituting the column's whole expression into the filter. For cheap
columns that is what we want; for a parsed page or JSON document it means
parsing everything twice, once to filter and once to project. Passing the rows
through a generator (``inline`` of a one-element array) makes the computed
columns generator output, which no filter can be pushed below.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def evaluate_once(df: DataFrame) -> DataFrame:
    """The same rows and columns, computed before any later filter runs."""
    return df.select(F.inline(F.array(F.struct(*[F.col(f"`{c}`") for c in df.columns]))))
