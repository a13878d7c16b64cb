"""Duplicates of texts and vectors against brute force over made-up rows."""

import os
import random
import re

import numpy as np
from compare import diff
from pyspark.sql import functions as F

from shopflow.llm import exact_duplicates as exact
from shopflow.llm.components import connected_components
from shopflow.llm.embedding_duplicates import NEIGHBOURS, embedding_near_duplicates, nearest_e8
from shopflow.llm.near_duplicates import fewest_matches, linked_labels, near_duplicates


def _smallest_reachable(ids, linked):
    parent = {i: i for i in ids}

    def root(i):
        while parent[i] != i:
            i = parent[i]
        return i

    for a in ids:
        for b in ids:
            if a < b and linked(a, b):
                x, y = sorted((root(a), root(b)))
                parent[y] = x
    return {i: root(i) for i in ids}


def test_components_of_a_chain_a_star_and_a_ring(spark):
    links = [(k, k + 1) for k in range(10, 30)] + [(50, k) for k in range(40, 60)] + [(70, 71), (71, 72), (72, 70), (None, 3), (5, 5)]
    found = connected_components(spark.createDataFrame(links, "a long, b long")).collect()
    want = {k: 10 for k in range(11, 31)} | {k: 40 for k in range(41, 60)} | {71: 70, 72: 70}
    assert {r.node: r.component for r in found} == want and len(found) == len(want)


def test_exact_duplicates_match_sql_over_stored_documents(spark, data_dir):
    for name in ("sf0.001", "sf0.01"):
        root = os.path.join(data_dir, name)
        assert diff(exact.document_exact_duplicates(spark, root), exact.EXACT_DUPLICATES_SQL, root) is None


def test_exact_duplicates_of_odd_rows_and_ambiguous_chunks(odd):
    out = {r.doc_id: r for r in exact.exact_duplicates(odd).collect()}
    assert len(out) == 10 and [out[k].keep_id for k in range(1, 10)] == [1, 1, 3, 4, 4, 6, 6, 8, 9]
    assert out[1].group_size == 2 and not out[2].kept and not out[None].kept
    ambiguous = exact.exact_duplicates(odd, identify=lambda chunk: F.length(chunk) % 2)
    assert sorted(map(str, ambiguous.collect())) == sorted(map(str, out.values()))
    assert exact.exact_duplicates(odd.limit(0)).count() == 0


def test_near_duplicates_match_brute_force(documents):
    rng = random.Random(3)
    base = [[f"w{rng.randrange(300)}" for _ in range(n)] for n in (4, 5, 30, 120, 400)]
    texts = []
    for words in base:
        for changes in (0, 0, 1, 2, 5, 12):
            copy = words.copy()
            for _ in range(changes):
                copy[rng.randrange(len(copy))] = f"new{rng.random()}"
            texts.append(" ".join(copy).upper() if changes == 1 else "\t".join(copy))

    def shingles(text):
        words = re.findall(r"[^\x20\x09-\x0D]+", text.lower())
        return {tuple(words[k : k + 5]) for k in range(max(1, len(words) - 4))} if words else set()

    sets = {k: shingles(t) for k, t in enumerate(texts, 1)}
    want = _smallest_reachable(list(sets), lambda a, b: 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b]))
    out = near_duplicates(documents(texts)).collect()
    assert {r.doc_id: r.component_id for r in out} == want
    assert {r.doc_id: r.n_shingles for r in out} == {k: len(s) for k, s in sets.items()}


def test_near_duplicates_of_odd_rows(odd):
    out = {r.doc_id: r for r in near_duplicates(odd).collect()}
    assert [out[k].component_id for k in range(1, 10)] == [1, 2, 3, 4, 4, 6, 6, 8, 9]
    assert out[1].n_shingles == 0 and out[1].kept and out[None].component_id is None and not out[None].kept
    assert near_duplicates(odd.limit(0)).count() == 0


def test_links_across_blocks_and_pruning_bounds():
    sets = [np.arange(n, n + 100, dtype=np.uint64) for n in (0, 5, 10, 400)]
    assert linked_labels(sets, np.zeros(4, bool)).tolist() == [0, 0, 0, 3]
    assert linked_labels(sets, np.array([False, False, True, True])).tolist() == [0, 0, 0, 3]
    assert 0 < fewest_matches(32, 0.75, 1e-4) < fewest_matches(32, 0.75, 0.1) <= 24


def test_e8_points_are_nearest():
    points = np.random.default_rng(1).standard_normal((500, 8)) * 3
    home = nearest_e8(points)
    own = ((points - home) ** 2).sum(axis=1)
    other = ((points[:, None] - home[:, None] - NEIGHBOURS) ** 2).sum(axis=2).min(axis=1)
    assert len(NEIGHBOURS) == 240 and (own <= other + 1e-9).all()


def test_embedding_links_match_brute_force(spark):
    rng = np.random.default_rng(2)
    centres = rng.standard_normal((40, 64))
    vectors = np.repeat(centres, 5, axis=0) + rng.standard_normal((200, 64)) * rng.choice([0, 0.05, 0.12, 0.2], 200)[:, None]
    labels = rng.integers(0, 2, 200)
    rows = [(k, v.tolist(), int(x)) for k, (v, x) in enumerate(zip(vectors, labels))]
    unusable = [(900, None, 1), (901, [0.0] * 64, 1), (902, [float("nan")] * 64, 1), (903, [None] * 64, 1), (904, rows[0][1], None), (905, [], 1)]
    out = {r.vec_id: r for r in embedding_near_duplicates(
        spark.createDataFrame(rows + unusable, "vec_id long, embedding array<double>, label int")).collect()}
    unit = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    near = (unit @ unit.T >= 0.98) & (labels[:, None] == labels)
    assert [out[k].n_links for k in range(200)] == (near.sum(axis=1) - 1).tolist()
    assert {k: out[k].component_id for k in range(200)} == _smallest_reachable(range(200), lambda a, b: near[a, b])
    assert all(out[k].n_links == 0 and out[k].kept for k, _, _ in unusable)


def test_vectors_of_different_length_are_never_linked(spark):
    rows = [(k, [1.0, 0.001 * k, 0.5][: 2 + k % 2], "x") for k in range(600)]
    found = embedding_near_duplicates(spark.createDataFrame(rows, "vec_id long, embedding array<double>, label string")).collect()
    assert len(found) == 600 and {r.component_id % 2 == r.vec_id % 2 for r in found} == {True}
    assert embedding_near_duplicates(spark.createDataFrame(rows, "vec_id long, embedding array<double>, label string").limit(0)).count() == 0
