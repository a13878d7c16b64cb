"""Operators over a whole collection, against plain versions of the same rules."""

import math
import random
import re
from collections import Counter, defaultdict

import pytest
from compare import diff

from shopflow.llm import repeated_lines
from shopflow.llm.lexical_search import ranked_documents
from shopflow.llm.source_divergence import source_divergence

LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
WORDS = ["Oak", "elm", "ÉTÉ", "été", "fir2", "x", "日本", "ash", "yew", "😀z"]


def made_up_texts(rng, n, separators=(" ", "\n", "-", " 7 ", " ")):
    return ["".join(rng.choice(WORDS[: 3 + k % 8]) + rng.choice(separators) for _ in range(rng.randrange(30))) for k in range(n)]


def ranked_by_hand(texts, items, k):
    terms = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+").findall
    docs = {i: c for i, t in texts if (c := Counter(terms((t or "").translate(LOWER))))}
    n, total, df = len(docs), sum(c.total() for c in docs.values()), Counter(t for c in docs.values() for t in c)
    for item, text in items:
        scores = []
        for doc, c in docs.items():
            m = 100 - 25 + 25 * c.total() * n // total
            scores.append((-sum(r * math.floor(1000 * math.log((2 * n + 2) / (2 * df[t] + 1))) * (10**9 * c[t] // (1000 * c[t] + 12 * m))
                                for t, r in Counter(terms((text or "").translate(LOWER))).items() if t in c), doc))
        yield from ((item, rank, doc, -s) for rank, (s, doc) in enumerate(sorted(s for s in scores if s[0])[:k], 1))


def test_ranked_search_equals_scoring_every_document(spark, documents, odd):
    texts = made_up_texts(random.Random(3), 300) + ["Oak elm"] * 40 + [None, "", "long oak " * 50_000]
    items = [(1, "oak OAK fir2, 日本"), (2, "été"), (3, None), (4, "nowhere"), (5, "elm-elm x yew")]
    asked = spark.createDataFrame([*items, items[0]], "item_id int, text string")
    rows = ranked_documents(documents(texts).repartition(3), asked, k=7).collect()
    assert sorted(map(tuple, rows)) == sorted(ranked_by_hand(enumerate(texts, 1), items, 7))
    assert ranked_documents(documents(texts).limit(0), asked).count() == 0 == ranked_documents(documents(texts), asked.limit(0)).count()
    assert {r.doc_id for r in ranked_documents(odd, spark.createDataFrame([("a", "same x id")], "item_id string, text string")).collect()} == {4, 5, 6, 7}


def test_long_item_lists_are_searched_in_blocks(spark, documents, monkeypatch):
    texts, items = made_up_texts(random.Random(4), 60), [(k, word) for k, word in enumerate(WORDS)]
    monkeypatch.setattr("shopflow.llm.lexical_search.ITEM_BYTES", 16)
    rows = ranked_documents(documents(texts), spark.createDataFrame(items, "item_id long, text string"), k=3).collect()
    assert sorted(map(tuple, rows)) == sorted(ranked_by_hand(enumerate(texts, 1), items, 3))


def compared_by_hand(rows, least, top):
    terms = re.compile(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+").findall
    groups, langs, holders = defaultdict(Counter), defaultdict(Counter), defaultdict(Counter)
    for lang, source, text in ([x or "" for x in row] for row in rows):
        counts = Counter(terms(text.translate(LOWER)))
        groups[lang, source] += counts
        langs[lang] += counts
        holders[lang].update(counts.keys())
    for (lang, source), counts in groups.items():
        kept = [t for t, n in holders[lang].items() if n >= least]

        def shares(c):
            return {t: 1 + 10**9 * (c[t] + 2) // (sum(c[u] for u in kept) + 2 * len(kept)) for t in kept}

        def distance(a, b):
            return (a - b) ** 2 // (a + b)

        p, q = shares(counts), shares(langs[lang])
        pairs = [(-sum(distance(p[t], r[t]) for t in kept), s) for (la, s), c in groups.items() if la == lang and s != source for r in [shares(c)]]
        words = [(-distance(p[t], q[t]), t) for t in kept if counts[t] and p[t] > q[t]]
        for part, found in (("pair", sorted(pairs)), ("term", sorted(words)[:top])):
            yield from ((lang, source, part, item, -v, rank) for rank, (v, item) in enumerate(found, 1))


def test_source_divergence_equals_summing_every_term(spark):
    rng = random.Random(5)
    rows = [(rng.choice(["en", "en", "de", None]), rng.choice(["a", "b", "c", None, ""]), t) for t in made_up_texts(rng, 200)]
    rows += [("en", "silent", None), ("fr", "a", "seldom"), ("fr", "b", "")] + [("en", "a", "Oak oak")] * 30
    # Columns of the operator's own names must not disturb it.
    docs = spark.createDataFrame([(*row, 1, 1) for row in rows], "lang string, source string, text string, number int, terms int")
    assert sorted(map(tuple, source_divergence(docs, top=4).collect())) == sorted(compared_by_hand(rows, 10, 4))
    assert source_divergence(docs.limit(0)).count() == 0


@pytest.mark.parametrize("common", [100, 2])
def test_repeated_lines_stay_in_the_last_document(spark, documents, odd, tmp_path, monkeypatch, common):
    # With a low bound, frequent lines are summed up before the others are sorted.
    monkeypatch.setattr(repeated_lines, "COMMON", common)
    rng = random.Random(6)
    notes = [f"this is notice number {k} of the ÉDITION" for k in range(12)] + ["short", "", "exactly 20 letters !"]
    texts = ["\n".join(rng.choice(["", " ", "\t"]) + rng.choice([str, str.upper])(rng.choice(notes[: 4 + k % 12])) + rng.choice(["", " \r"])
                       for _ in range(rng.choice([0, 1, 5, 200]))) for k in range(60)] + [None, ""]
    documents(texts).select("doc_id", "text").coalesce(1).write.parquet(str(tmp_path / "raw"))
    stored = next((tmp_path / "raw").glob("*.parquet")).rename(tmp_path / "documents.parquet")
    assert diff(repeated_lines.document_lines(spark, str(tmp_path)), repeated_lines.REPEATED_LINES_SQL, str(stored.parent)) is None
    same = repeated_lines.without_repeated_lines(odd)
    assert {(r.doc_id, r.kept_text, r.n_dropped) for r in same.collect()} == {(r.doc_id, r.text or "", 0) for r in odd.collect()}
    assert same.count() == 10 and repeated_lines.without_repeated_lines(odd.limit(0)).count() == 0


def test_repeated_rows_count_as_one_document(spark):
    line = "a line that is long enough"
    rows = [(1, line), (1, line), (2, line), (None, line), (None, f"{line}\nown")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    kept = sorted((r.doc_id or 0, r.kept_text, r.n_dropped) for r in repeated_lines.without_repeated_lines(docs).collect())
    assert kept == [(0, "", 1), (0, "own", 1), (1, "", 1), (1, "", 1), (2, line, 0)]
    two = repeated_lines.without_repeated_lines(docs.where("doc_id is not null"))
    assert {r.n_dropped for r in two.collect()} == {0}
