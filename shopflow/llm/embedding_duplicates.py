"""Near-duplicate embeddings: E8 lattice hashing with an exact cosine check.

Each table projects the unit vectors to eight dimensions with its own random
orthonormal matrix and decodes them to the nearest point of the E8 lattice, the
densest packing there. A vector is filed under its own lattice cell and under
the neighbouring cells nearest to it; vectors of one label that meet in a cell
are compared by cosine in double precision.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations, product

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopflow.llm.blocks import GROUP, meet_in_blocks, spread_labels, whole_groups
from shopflow.llm.components import connected_components
from shopflow.llm.storage import stored
from shopflow.sources.tables import read_table

BLOCK_ROWS = 2048

#: The 240 shortest vectors of E8: two coordinates of +-1, or all of +-1/2 with an even number of minus signs.
NEIGHBOURS = np.array(
    [[s[(i, j).index(k)] if k in (i, j) else 0 for k in range(8)]
     for i, j in combinations(range(8), 2) for s in product((1, -1), repeat=2)]
    + [[x / 2 for x in s] for s in product((1, -1), repeat=8) if s.count(-1) % 2 == 0], dtype=float)


def _nearest_even(x: np.ndarray) -> np.ndarray:
    """Nearest integer points with an even coordinate sum."""
    point = np.rint(x)
    odd = np.flatnonzero(point.sum(axis=1) % 2)
    gap = x[odd] - point[odd]
    worst = np.abs(gap).argmax(axis=1)
    point[odd, worst] += np.where(gap[np.arange(len(odd)), worst] >= 0, 1, -1)
    return point


def nearest_e8(x: np.ndarray) -> np.ndarray:
    """Nearest E8 lattice points of rows of eight coordinates (Conway and Sloane, 1982)."""
    whole, half = _nearest_even(x), _nearest_even(x - 0.5) + 0.5
    closer = ((x - whole) ** 2).sum(axis=1) <= ((x - half) ** 2).sum(axis=1)
    return np.where(closer[:, None], whole, half)


def lattice_cells(vectors: np.ndarray, tables: int, probes: int, scale: float, seed: int = 8) -> np.ndarray:
    """Cell keys of unit vectors: for each table the own cell, then the nearest ``probes`` neighbours."""
    rng = np.random.default_rng(seed)
    width = vectors.shape[1]
    out = []
    for table in range(tables):
        matrix = np.linalg.qr(rng.standard_normal((max(width, 8), 8)))[0][:width]
        x = vectors @ matrix * (np.sqrt(width / 8) / scale)
        home = nearest_e8(x)
        closeness = (x - home) @ NEIGHBOURS.T
        near = np.argsort(-closeness, axis=1, kind="stable")[:, :probes]
        cells = np.concatenate([home[:, None], home[:, None] + NEIGHBOURS[near]], axis=1)
        key = np.full(cells.shape[:2], table + 1, dtype=np.uint64)
        for k in range(8):
            key = (key ^ (2 * cells[:, :, k]).astype(np.int64).view(np.uint64)) * np.uint64(0x9E3779B97F4A7C15)
            key ^= key >> np.uint64(31)
        out.append(key.view(np.int64))
    return np.concatenate(out, axis=1)


def _unit_rows(column: pa.ChunkedArray | pa.Array) -> np.ndarray:
    x = np.array(column.to_pylist(), dtype=float)
    x /= np.abs(x).max(axis=1, keepdims=True)
    return x / np.linalg.norm(x, axis=1, keepdims=True)


def _file_in_cells(tables: int, probes: int, scale: float):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            widths = np.array([len(v) for v in batch.column("vector").to_pylist()], dtype=int)
            for width in np.unique(widths):
                part = batch.take(pa.array(np.flatnonzero(widths == width)))
                cells = lattice_cells(_unit_rows(part.column("vector")), tables, probes, scale)
                yield pa.RecordBatch.from_arrays(
                    [part.column("id"), part.column("group"), pa.array(list(cells), pa.list_(pa.int64()))],
                    ["id", "group", "cells"])

    return run


def _close_pairs(similarity: float):
    """Per group: how many others each vector links with, and links that join its parts.

    Two vectors may meet in several cells. They count in the smallest only.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table, limits in whole_groups(batches, ["group", "cell", *GROUP]):
            ids, copies, in_b = (table[c].to_numpy() for c in ("id", "copies", "in_b"))
            cell, out = table["cell"].to_numpy(), []
            for start, end in zip(limits[:-1], limits[1:]):
                unit = _unit_rows(table["vector"][start:end])
                close = unit @ unit.T >= similarity
                np.fill_diagonal(close, False)
                if in_b[start:end].any():
                    close &= in_b[start:end, None] != in_b[None, start:end]
                if not close.any():
                    continue
                own = table["cells"][start:end].to_pylist()
                earlier = [[c for c in cells if c < cell[start]] for cells in own]
                _, code = np.unique(np.array([c for cells in earlier for c in cells], dtype=np.int64), return_inverse=True)
                met = np.zeros((end - start, code.max(initial=-1) + 1), dtype=np.float32)
                met[np.repeat(np.arange(end - start), [len(c) for c in earlier]), code] = 1
                close &= met @ met.T == 0
                i, j = np.nonzero(close)
                label = spread_labels(end - start, i, j)
                links = close @ copies[start:end]
                some = np.flatnonzero(links)
                out.append((ids[start + some], ids[start + label[some]], links[some]))
            if out:
                yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(x)) for x in zip(*out)], ["a", "b", "links"])

    return run


def embedding_near_duplicates(vectors: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding",
                              label_col: str = "label", similarity: float = 0.98, tables: int = 6,
                              probes: int = 2, scale: float = 0.5) -> DataFrame:
    """One row per vector: id, ``n_links``, ``component_id`` and ``kept``.

    Vectors of equal, non-null label link from ``similarity`` on. ``n_links``
    counts the other vectors linked directly, ``component_id`` is the smallest
    id reachable and ``kept`` marks the vector that has it. Vectors that are
    null, empty, zero or hold a null or non-finite component link with nothing;
    vectors of different length are never linked. Rows that repeat an id count
    as one vector if their vectors are equal. Other columns are not read.

    ``tables``, ``probes`` and ``scale`` set the index: more tables and probes
    find more of the links just above the threshold, a larger cell (``scale``,
    in units of the projected vectors' length) as well, at more comparisons.
    """
    rows = vectors.select(F.col(id_col).cast("long").alias("id"), F.col(vector_col).cast("array<double>").alias("vector"),
                          F.xxhash64(label_col, F.size(vector_col)).alias("group"), F.col(label_col).isNotNull().alias("labelled"))
    finite = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf")))
    usable = rows.where(F.col("labelled") & F.col("id").isNotNull() & finite & F.exists("vector", lambda x: x != 0))
    # Equal vectors of one label are compared once, for the smallest id among them.
    classes = stored(usable.groupBy("group", "vector").agg(F.min("id").alias("id"), F.countDistinct("id").alias("copies")),
                     "vectors")
    filed = classes.select("id", "group", "vector").mapInArrow(
        _file_in_cells(tables, probes, scale), "id long, group long, cells array<long>")
    filed = stored(filed, "cells")
    entries = filed.select("id", "group", F.explode("cells").alias("cell"))
    shared = entries.join(entries.groupBy("group", "cell").count().where("count > 1"), ["group", "cell"])
    carried = shared.select("id", "group", "cell").join(filed, ["id", "group"]).join(classes, ["id", "group"])
    found = stored(meet_in_blocks(carried, ["group", "cell"], "id", BLOCK_ROWS).mapInArrow(
        _close_pairs(similarity), "a long, b long, links long"), "vector-links")
    linked = found.groupBy(F.col("a").alias("id")).agg(F.sum("links").alias("links"))
    components = connected_components(found).withColumnRenamed("node", "id")
    answers = (classes.join(linked, "id", "left").join(components, "id", "left")
               .select("group", "vector", F.coalesce("component", "id").alias("component"),
                       (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("links")))
    every = rows.withColumn("vector", F.when(F.col("labelled"), F.col("vector"))).join(answers, ["group", "vector"], "left")
    component = F.when(F.col("id").isNotNull(), F.coalesce("component", "id"))
    return every.select(F.col("id").alias(id_col), F.coalesce("links", F.lit(0)).cast("long").alias("n_links"),
                        component.alias("component_id"), F.coalesce(component == F.col("id"), F.lit(False)).alias("kept"))


def vector_near_duplicates(spark: SparkSession, tables: str) -> DataFrame:
    """Near-duplicate groups of all stored embeddings."""
    return embedding_near_duplicates(read_table(spark, tables, "embeddings"))
