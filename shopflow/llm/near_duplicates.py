"""Near-duplicate documents: MinHash bands, Bayesian pruning, exact confirmation.

Documents are compared as sets of five-word shingles and linked from a Jaccard
similarity of 0.75 on. The steps:

1. Each text becomes a signature of 128 minimum hashes and a digest of its whole
   set. Documents with equal sets form one class, whose smallest id stands for it.
2. Class representatives that share any of 32 bands of four minimum hashes are
   candidates. Their signatures are compared in batches of 32 hashes; a pair is
   given up as soon as the posterior probability that its similarity reaches the
   threshold falls below ``miss`` (Satuluri and Parthasarathy, "Bayesian
   Locality Sensitive Hashing for Fast Similarity Search", 2012).
3. Survivors are confirmed on their full shingle sets. Only links that join two
   separate groups are written, never all pairs of a group of copies.
"""

from __future__ import annotations

from collections.abc import Iterator
from math import comb

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest, xxh3_128_digest

from shopflow.llm.blocks import GROUP, meet_in_blocks, spread_labels, whole_groups
from shopflow.llm.components import connected_components
from shopflow.llm.storage import small_side, stored
from shopflow.sources.tables import read_table

SHINGLE_WORDS = 5
PERCENT = 75
HASHES = 128
BAND_ROWS = 4
BATCH = 32
#: Rows of a band's bucket, and texts of a candidate group, that one block holds.
SIGNATURE_BLOCK, TEXT_BLOCK = 2048, 1024

_MIX = np.uint64(0x9E3779B97F4A7C15)
_SEEDS = np.random.default_rng(20).integers(1, 2**32, (2, HASHES), dtype=np.uint64).astype(np.uint32)
_FACTORS, _OFFSETS = _SEEDS[0] | np.uint32(1), _SEEDS[1]


def shingle_hashes(text: bytes | None) -> np.ndarray:
    """Sorted distinct 64-bit hashes of a text's shingles.

    Words are runs of bytes other than ASCII white space, with A-Z in lower case.
    A text of fewer than five words is one shingle; one without words has none.
    """
    words = (text or b"").lower().split()
    if not words:
        return np.zeros(0, dtype=np.uint64)
    ids = np.fromiter(map(xxh3_64_intdigest, words), np.uint64, len(words))
    width = min(SHINGLE_WORDS, len(ids))
    out = np.full(len(ids) - width + 1, width, dtype=np.uint64)
    for k in range(width):
        out = out * _MIX + ids[k : k + len(out)]
        out ^= out >> np.uint64(32)
    out = np.sort(out * _MIX)
    return out[np.append(True, out[1:] != out[:-1])]


def signature(shingles: np.ndarray) -> np.ndarray:
    """Minimum of each of the hash functions over a non-empty set of shingles."""
    low = (shingles >> np.uint64(32)).astype(np.uint32)
    least = np.full(HASHES, 2**32 - 1, dtype=np.uint32)
    for at in range(0, len(low), 512):
        np.minimum(least, (low[at : at + 512, None] * _FACTORS + _OFFSETS).min(axis=0), out=least)
    return least


def fewest_matches(compared: int, similarity: float, miss: float) -> int:
    """Matches of ``compared`` hashes below which a pair is given up.

    With a uniform prior, the posterior probability that the similarity is at
    least ``s`` after ``m`` matches of ``n`` is P(Binomial(n + 1, s) <= m).
    """
    below = 0.0
    for m in range(compared + 1):
        below += comb(compared + 1, m) * similarity**m * (1 - similarity) ** (compared + 1 - m)
        if below >= miss:
            return m
    return compared


def _sketches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for at in range(0, batch.num_rows, 1000):
            part = batch.slice(at, 1000)
            sizes, digests, bands, bits = [], [], [], []
            for text in part.column(1).cast(pa.binary()).to_pylist():
                shingles = shingle_hashes(text)
                sizes.append(len(shingles))
                if not len(shingles):
                    digests.append(None), bands.append(None), bits.append(None)
                    continue
                least = signature(shingles)
                rows = least.reshape(-1, BAND_ROWS).astype(np.uint64)
                keys = np.arange(len(rows), dtype=np.uint64)
                for k in range(BAND_ROWS):
                    keys = (keys ^ rows[:, k]) * _MIX
                    keys ^= keys >> np.uint64(29)
                digests.append(xxh3_128_digest(shingles.tobytes()))
                bands.append(keys.view(np.int64))
                bits.append((least >> np.uint32(9)).astype(np.uint8).tobytes())
            yield pa.RecordBatch.from_arrays(
                [part.column(0), pa.array(sizes, pa.int64()), pa.array(digests, pa.binary()),
                 pa.array(bands, pa.list_(pa.int64())), pa.array(bits, pa.binary())],
                ["id", "n_shingles", "digest", "bands", "bits"])


def surviving_pairs(a: np.ndarray, b: np.ndarray, fewest: list[int]) -> tuple[np.ndarray, np.ndarray]:
    """Rows of two signature matrices whose similarity may still reach the threshold."""
    found = []
    step = max(1, 4_000_000 // (len(b) * BATCH))
    for at in range(0, len(a), step):
        matches = (a[at : at + step, None, :BATCH] == b[None, :, :BATCH]).sum(axis=2)
        i, j = np.nonzero(matches >= fewest[0])
        matches = matches[i, j]
        i = i + at
        for k, least in enumerate(fewest[1:], 1):
            batch = slice(k * BATCH, (k + 1) * BATCH)
            matches = np.concatenate([np.zeros(0, np.int64), *(
                m + (a[x, batch] == b[y, batch]).sum(axis=1)
                for m, x, y in zip(*(np.array_split(v, len(i) // 100_000 + 1) for v in (matches, i, j))))])
            keep = matches >= least
            i, j, matches = i[keep], j[keep], matches[keep]
        found.append((i, j))
    return np.concatenate([x for x, _ in found]), np.concatenate([x for _, x in found])


def _candidate_links(fewest: list[int]):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table, limits in whole_groups(batches, ["band", *GROUP]):
            ids, in_b = table["id"].to_numpy(), table["in_b"].to_numpy()
            bits = np.frombuffer(b"".join(table["bits"].to_pylist()), np.uint8).reshape(-1, HASHES)
            ends: list[tuple[np.ndarray, np.ndarray]] = []
            for start, end in zip(limits[:-1], limits[1:]):
                own, second = np.arange(start, end), np.flatnonzero(in_b[start:end]) + start
                first = np.setdiff1d(own, second, assume_unique=True) if len(second) else own
                i, j = surviving_pairs(bits[first], bits[second if len(second) else own], fewest)
                label = spread_labels(end - start, first[i] - start, (second if len(second) else own)[j] - start)
                moved = np.flatnonzero(label != np.arange(end - start))
                ends.append((ids[start + moved], ids[start + label[moved]]))
            yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(x)) for x in zip(*ends)], ["a", "b"])

    return run


def linked_labels(sets: list[np.ndarray], in_b: np.ndarray) -> np.ndarray:
    """Groups of non-empty sets that reach the similarity, as each row's smallest row.

    With rows of two blocks only pairs across them are compared. Small sets go
    first, and pairs already in one group are not compared again.
    """
    sizes = np.array([len(s) for s in sets])
    starts = np.concatenate([[0], np.cumsum(sizes)[:-1]])
    vocabulary, codes = np.unique(np.concatenate(sets), return_inverse=True)
    held = np.zeros(len(vocabulary), dtype=bool)
    label, across = np.arange(len(sets)), in_b.any()
    for x in np.argsort(sizes, kind="stable"):
        others = (label != label[x]) & (100 * np.minimum(sizes, sizes[x]) >= PERCENT * np.maximum(sizes, sizes[x]))
        if across:
            others &= in_b != in_b[x]
        if not others.any():
            continue
        own = codes[starts[x] : starts[x] + sizes[x]]
        held[own] = True
        common = np.add.reduceat(held[codes], starts, dtype=np.int64)
        held[own] = False
        linked = others & (100 * common >= PERCENT * (sizes + sizes[x] - common))
        if linked.any():
            joined = np.unique(np.append(label[linked], label[x]))
            label[np.isin(label, joined)] = joined[0]
    return label


def _confirmed_links(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for table, limits in whole_groups(batches, ["component", *GROUP]):
        ids, in_b = table["id"].to_numpy(), table["in_b"].to_numpy()
        texts = table["text"].cast(pa.binary())
        ends = []
        for start, end in zip(limits[:-1], limits[1:]):
            label = linked_labels([shingle_hashes(t.as_py()) for t in texts[start:end]], in_b[start:end])
            moved = np.flatnonzero(label != np.arange(end - start))
            ends.append((ids[start + moved], ids[start + label[moved]]))
        yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(x)) for x in zip(*ends)], ["a", "b"])


def near_duplicates(documents: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                    miss: float = 1e-4) -> DataFrame:
    """One row per document: id, ``n_shingles``, ``component_id`` and ``kept``.

    ``component_id`` is the smallest id reachable by links, the document's own
    included, and ``kept`` marks the document that has it. ``miss`` is the
    probability at which a batch of hashes gives up a pair that should be linked.
    Documents without words link with nothing. Rows that repeat an id and text
    get the same answer; rows without an id have no component and are not kept.
    Other columns are not read.
    """
    docs = documents.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    sketches = stored(
        docs.mapInArrow(_sketches, "id long, n_shingles long, digest binary, bands array<long>, bits binary"),
        "sketches")
    classes = sketches.where("digest is not null and id is not null").groupBy("digest").agg(F.min("id").alias("id"))
    single = stored(sketches.join(classes.select("id"), "id", "left_semi").dropDuplicates(["id"]).select("id", "bands", "bits"),
                    "single-sketches")
    banded = single.select("id", F.explode("bands").alias("band"))
    fewest = [fewest_matches(n, PERCENT / 100, miss) for n in range(BATCH, HASHES + 1, BATCH)]
    candidates = connected_components(
        meet_in_blocks(banded, ["band"], "id", SIGNATURE_BLOCK, single.select("id", "bits"))
        .mapInArrow(_candidate_links(fewest), "a long, b long"))
    members = stored(candidates.select(F.col("node").alias("id"), "component").union(
        candidates.select(F.col("component").alias("id"), "component").distinct()), "candidates")
    texts = docs.join(small_side(members), "id")
    links = meet_in_blocks(texts, ["component"], "id", TEXT_BLOCK).mapInArrow(_confirmed_links, "a long, b long")
    found = connected_components(links).withColumnRenamed("node", "id")
    classes = classes.join(found, "id", "left").select("digest", F.coalesce("component", "id").alias("component_id"))
    own = sketches.select("id", "n_shingles", "digest").join(classes, "digest", "left")
    component = F.when(F.col("id").isNotNull(), F.coalesce("component_id", "id"))
    return own.select(F.col("id").alias(id_col), "n_shingles", component.alias("component_id"),
                      F.coalesce(component == F.col("id"), F.lit(False)).alias("kept"))


def document_near_duplicates(spark: SparkSession, tables: str) -> DataFrame:
    """Near-duplicate groups of all stored documents."""
    return near_duplicates(read_table(spark, tables, "documents"))
