"""Tokens, chat formatting, mixing and surrogates over made-up texts."""

import os
import random
import re

import tiktoken

from shopflow.llm.byte_pairs import RANK_FILE, SPLIT_PATTERN, BytePairs, parse_ranks, tokenized
from shopflow.llm.mixing import mix_to_targets
from shopflow.llm.preferences import TURNS, conversations, format_preferences
from shopflow.llm.surrogates import with_surrogates

RANKS = os.path.join(os.environ["TOKENIZER_DIR"], RANK_FILE)


def test_tokens_equal_the_merges_and_decode(odd):
    with open(RANKS, "rb") as f:
        ranks = parse_ranks(f.read())
    merges = tiktoken.Encoding("own", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
    own, rng = BytePairs(ranks), random.Random(7)
    for _ in range(3000):
        text = "".join(rng.choice("aeinrst AB.,'12\n\t\x1c éüñßж日😀") for _ in range(rng.randrange(40)))
        assert own.encode(text).tolist() == merges.encode_ordinary(text)
    texts = {r.doc_id: r.text or "" for r in odd.collect()}
    rows = tokenized(odd, RANKS).collect()
    assert len(rows) == 10 and all(bytes(r.decoded).decode() == texts[r.doc_id] for r in rows)
    assert all(list(r.token_ids) == merges.encode_ordinary(texts[r.doc_id]) for r in rows)
    assert tokenized(odd.limit(0), RANKS).count() == 0


def test_preferences_share_their_prompt_once(spark):
    # Made-up chat turns.
    start = [("user", "hello"), ("assistant", "hi"), ("user", "why?")]
    pairs = [(1, [*start, ("assistant", "because")], [*start, ("assistant", "no"), ("user", None)]), (2, start, start),
             (3, None, [(None, "x")]), (4, [None], []), (5, start[:1], start)]
    out = {r.pair_id: r for r in format_preferences(spark.createDataFrame(pairs, f"pair_id long, chosen {TURNS}, rejected {TURNS}")).collect()}
    assert out[1].prompt == ("<|im_start|>user\nhello<|im_end|>\n<|im_start|>assistant\nhi<|im_end|>\n<|im_start|>user\nwhy?<|im_end|>\n")
    assert [tuple(s) for s in out[1].chosen] == [("<|im_start|>assistant\n", False), ("because<|im_end|>\n", True)]
    assert [s.learn for s in out[1].rejected] == [False, True, False]
    assert (out[2].prompt_turns, out[2].chosen, out[2].rejected) == (3, [], [])
    assert out[3].prompt == "" and out[3].rejected[0].text == "<|im_start|>user\nx<|im_end|>\n"
    assert out[4].prompt_turns == 0 and out[5].prompt_turns == 1 and len(out[5].rejected) == 3


def test_turns_without_a_conversation_are_not_mixed(spark):
    # Made-up chat turns.
    turns = [(1, 2, "assistant", "hi"), (1, 1, "user", "hello"), (None, 1, "user", "a"), (None, 1, "user", "b")]
    rows = conversations(spark.createDataFrame(turns, "conv_id long, turn int, role string, text string")).collect()
    assert sorted((r.conv_id or 0, [t.text for t in r.turns]) for r in rows) == [(0, ["a"]), (0, ["b"]), (1, ["hello", "hi"])]


def test_mixing_meets_its_targets_and_keeps_every_document(spark, documents, odd):
    texts = ["the cat and the dog sat"] * 80 + ["der hund und die katze sind"] * 20
    taught = spark.createDataFrame([(t, "de" if "und" in t else "en") for t in texts], "text string, domain string")
    rows = mix_to_targets(documents(texts), taught, {"en": 0.5, "de": 0.5}).collect()
    total = {d: sum(r.rate * r.tokens * r.domains[d] for r in rows) for d in ("en", "de")}
    assert abs(total["de"] / sum(total.values()) - 0.5) < 0.01 and all(r.copies >= 1 for r in rows)
    rows = mix_to_targets(documents(texts), taught, {"en": 0.2, "de": 0.8}, least=0.0).collect()
    total = {d: sum(r.rate * r.tokens * r.domains[d] for r in rows) for d in ("en", "de")}
    assert abs(total["de"] / sum(total.values()) - 0.8) < 0.01 and all(r.rate >= 0 for r in rows)
    for known in (taught, taught.limit(1), taught.limit(0)):
        assert mix_to_targets(odd, known).count() == 10 and mix_to_targets(odd.limit(0), known).count() == 0


def test_mixing_counts_words_between_any_white_space_and_ignores_case(spark, documents):
    taught = spark.createDataFrame([("the cat sat", "en"), ("der hund sitzt", "de")] * 20, "text string, domain string")
    texts = ["the\ncat\tsat", "  the   cat sat ", "THE CAT SAT", "the\u00a0cat\u3000sat", " \n", None]
    rows = sorted(mix_to_targets(documents(texts), taught).collect(), key=lambda r: r.doc_id)
    assert [r.tokens for r in rows] == [3, 3, 3, 3, 0, 0]
    assert all(abs(r.domains["en"] - rows[0].domains["en"]) < 1e-9 and r.domains["en"] > 0.9 for r in rows[:4])


def test_mixing_lifts_a_domain_with_one_row_in_ten_thousand(spark):
    # Made-up texts; one of them fills a third of all rows.
    taught = spark.range(40_000).selectExpr(
        "id", "CASE WHEN id % 10000 = 7 THEN 'kissa ja koira istuu' WHEN id % 3 = 0 THEN 'the same notice' "
        "ELSE concat('the cat and dog number ', id % 50) END AS text", "IF(id % 10000 = 7, 'fi', 'en') AS domain")
    documents = taught.withColumnRenamed("id", "doc_id")
    rates = mix_to_targets(documents, taught, {"en": 0.999, "fi": 0.001})
    tokens = {d: rates.selectExpr(f"sum(rate * tokens * domains['{d}'])").first()[0] for d in ("en", "fi")}
    assert abs(tokens["fi"] / sum(tokens.values()) - 0.001) < 0.00001
    assert rates.where("domains['fi'] > 0.5").count() == 4


def test_surrogates_keep_type_format_and_identity(documents, odd):
    # Made-up personal data and secrets.
    texts = ["Write to Ann.Lee@mail.example.org or +1 (555) 010-4477.", "ann.lee@mail.example.org, +1 555 010 4477", "+1 (555) 010-4478",
             "Mrs Ann Lee met Mr Lee; Госпожа Анна Ли", "host 10.20.30.40 card 4111 1111 1111 1111", 'password=abc123def456 token = "00ffee11aa22"']
    out = {r.doc_id: r.text for r in with_surrogates(documents(texts), "key").collect()}
    mail = re.search(r"to (\S+@\S+\.org) or \+1 \((\d{3})\) (\d{3})-(\d{4})\.$", out[1])
    assert mail and out[2] == f"{mail[1]}, +1 {mail[2]} {mail[3]} {mail[4]}"
    assert out[3] != out[1][-18:-1] and re.fullmatch(r"\+1 \(\d{3}\) \d{3}-\d{4}", out[3])
    names = re.fullmatch(r"Mrs (\w+a) (\w+) met Mr (\w+); Госпожа ([а-яА-Я]+) ([а-яА-Я]+)", out[4])
    assert names and names[2] == names[3] and "Lee" not in out[4]
    card = re.sub(r"\D", "", out[5].split("card")[1])
    assert sum(int(d) if k % 2 else sum(divmod(2 * int(d), 10)) for k, d in enumerate(card)) % 10 == 0 and len(card) == 16
    assert all(0 < int(x) < 255 for x in re.search(r"host ([\d.]+) card", out[5])[1].split("."))
    assert re.fullmatch(r'password=[a-z]{3}\d{3}[a-z]{3}\d{3} token = "\d\d[a-f]{4}\d\d[a-f]{2}\d\d"', out[6]) and "abc123" not in out[6]
    same = {r.doc_id: r for r in with_surrogates(odd, "key").collect()}
    assert {k: r.text for k, r in same.items()} == {r.doc_id: r.text for r in odd.collect()} and with_surrogates(odd.limit(0), "key").count() == 0


def test_surrogates_cover_the_forms_of_four_languages(documents):
    # Made-up personal data.
    values = ["+15551234567", "+33 1 23 45 67 89", "0170 1234567", "01 23 45 67 89", "030/1234567", "+49 170 1234567", "612 34 56 78",
              "(555) 234-5678", "3782 822463 10005", "jürgen.meyer@post.example.de"]
    texts = [f"Call {v}, 12 times in 2024." for v in values]
    texts.append("Mrs Anna Maria Schmidt came. Schmidt's car, said Anna, is Schmidts Auto. Herr Dr. Otto von Berg left.")
    out = [r.text for r in sorted(with_surrogates(documents(texts), "key").collect(), key=lambda r: r.doc_id)]
    for value, text in zip(values, out):
        new = re.fullmatch(r"Call (.+), 12 times in 2024\.", text)[1]
        assert len(new) == len(value) and not set(re.findall(r"[^\W_]{4,}", value)) & set(re.findall(r"[^\W_]{4,}", new)) and "ü" not in new
        assert re.sub(r"\w", "", new) == re.sub(r"\w", "", value) and new != value
    names = re.fullmatch(r"Mrs (\w+) (\w+) (\w+) came\. (\w+)'s car, said (\w+), is (\w+)s Auto\. Herr Dr\. \w+ \w+ \w+ left\.", out[-1])
    assert names and names[3] == names[4] == names[6] and names[1] == names[5]
    assert not re.search("Anna|Maria|Schmidt|Otto|Berg", out[-1])


def test_plain_numbers_are_no_personal_data(documents):
    # Made-up numbers and one made-up card number.
    texts = ["It cost 12.500.000 Euro.", "10 000 000 habitants, 250 000 000 in all", "at 1700000000000 ms", "version 1.2.3.4 and v1.2.3.4",
             "1.234.567.890 rows", "serial 4111111111111112", "serial 4111111111111112, card 4111111111111111"]
    rows = sorted(with_surrogates(documents(texts), "key").collect(), key=lambda r: r.doc_id)
    assert [r.text for r in rows[:-1]] == texts[:-1] and [r.replaced for r in rows] == [0] * 6 + [1]
    assert rows[-1].text.startswith("serial 4111111111111112, card 4") and "4111111111111111" not in rows[-1].text
