"""Comparing rows that share a key, without gathering a key in one task.

``meet_in_blocks`` deals the rows of every shared key into blocks of bounded
size and brings each two blocks together once. ``whole_groups`` hands a task its
groups one stretch at a time.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

GROUP = ["block_a", "block_b"]


def meet_in_blocks(rows: DataFrame, keys: Sequence[str], id_col: str, block_rows: int,
                   carried: DataFrame | None = None) -> DataFrame:
    """Rows of keys held by two or more, so that any two rows of a key meet once.

    A key with up to ``block_rows`` rows is one group. A larger one is cut into
    blocks by a hash of ``id_col``, and every pair of blocks makes a group.
    Adds ``block_a <= block_b`` (the group's blocks) and ``in_b`` (the row is of
    ``block_b`` and meets those of ``block_a``). Rows arrive partitioned by group
    and sorted by it. Columns of ``carried`` (one row per ``id_col``) are added
    only to the rows that meet others, so wide values are not moved for the rest.
    """
    keys = list(keys)
    sizes = rows.groupBy(*keys).agg(F.count("*").alias("key_rows")).where("key_rows > 1")
    blocks = F.ceil(F.col("key_rows") / block_rows)
    shared = rows.join(sizes, keys)
    dealt = (
        (shared if carried is None else shared.join(carried, id_col))
        .withColumn("own", F.pmod(F.xxhash64(id_col), blocks))
        .withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), blocks - 1)))
        .withColumn("block_a", F.least("own", "other"))
        .withColumn("block_b", F.greatest("own", "other"))
        .withColumn("in_b", F.col("own") > F.col("other"))
        .drop("own", "other", "key_rows")
    )
    return dealt.repartition(*keys, *GROUP).sortWithinPartitions(*keys, *GROUP)


def whole_groups(batches: Iterator[pa.RecordBatch], keys: Sequence[str]) -> Iterator[tuple[pa.Table, np.ndarray]]:
    """Stretches of complete groups with the limits of each group in them.

    ``batches`` are sorted by ``keys``; a group may run over several batches.
    """
    held: pa.Table | None = None
    for batch in batches:
        table = pa.Table.from_batches([batch])
        held = table if held is None else pa.concat_tables([held, table])
        starts = _starts(held, keys)
        if len(starts) > 1:
            yield held.slice(0, starts[-1]), starts
            held = held.slice(starts[-1])
    if held is not None and held.num_rows:
        yield held, np.append(_starts(held, keys), held.num_rows)


def _starts(table: pa.Table, keys: Sequence[str]) -> np.ndarray:
    if not table.num_rows:
        return np.zeros(0, dtype=np.int64)
    change = np.zeros(table.num_rows, dtype=bool)
    change[0] = True
    for key in keys:
        values = table[key].to_numpy()
        change[1:] |= values[1:] != values[:-1]
    return np.flatnonzero(change)


def spread_labels(n: int, i: np.ndarray, j: np.ndarray) -> np.ndarray:
    """The smallest row reachable from each of ``n`` rows by the links ``i - j``."""
    label = np.arange(n)
    while True:
        before = label.copy()
        np.minimum.at(label, i, label[j])
        np.minimum.at(label, j, label[i])
        label = label[label]
        if (label == before).all():
            return label
