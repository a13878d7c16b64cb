"""Byte-level BPE encoding and decoding with the rank file of a public tokenizer.

A piece of text is encoded without replaying its merges. An Aho-Corasick pass
finds the longest token that starts at every byte; the encoder takes longest
tokens first and steps back to shorter ones where two neighbours could not stand
side by side in a merged text. A sequence whose neighbours are all compatible is
the one that the merges produce, and compatibility is remembered per pair, so
the work is linear in the text. Bytes are mapped to Latin-1 characters, one to
one, for the automaton.
"""

from __future__ import annotations

import base64
import os
from array import array
from collections.abc import Callable, Iterator
from functools import lru_cache

import ahocorasick
import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from shopflow.sources.tables import read_table

#: How texts are split before merging, as published with the rank files.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
RANK_FILE = "byte_bpe_multi_50k.tiktoken"
#: Pieces and token pairs that one worker remembers before it starts afresh.
REMEMBERED = 100_000
#: Texts that a task encodes before it hands them on.
STEP = 200


class _Pieces(dict):
    """Pieces of text and their ranks as bytes of 32-bit numbers, encoded when first asked for."""

    def __init__(self, encode_piece: Callable[[str], list[int]]):
        super().__init__()
        self.encode_piece = encode_piece

    def __missing__(self, piece: str) -> bytes:
        if len(self) >= REMEMBERED:
            self.clear()
        known = self[piece] = array("i", self.encode_piece(piece.encode().decode("latin-1"))).tobytes()
        return known


class BytePairs:
    """Encoder and decoder for one vocabulary: ``token bytes -> rank``."""

    def __init__(self, ranks: dict[bytes, int]):
        self.ranks = {token.decode("latin-1"): rank for token, rank in ranks.items()}
        self.tokens = {rank: token for token, rank in self.ranks.items()}
        self.automaton = ahocorasick.Automaton()
        for token in self.ranks:
            self.automaton.add_word(token, token)
        self.automaton.make_automaton()
        self.widest = max(map(len, self.ranks), default=0)
        self.pairs: dict[tuple[str, str], bool] = {}
        self.prefixes: dict[str, str] = {}
        self.edges: dict[tuple[str, int], list[tuple[str, int]]] = {}
        self.pieces = _Pieces(self.encode_piece)

    def halves(self, token: str) -> tuple[str, str]:
        """The two parts whose merge makes ``token``: what lower ranks leave of it."""
        parts = list(token)
        while len(parts) > 2:
            _, at = min((self.ranks.get(a + b, len(self.ranks)), k) for k, (a, b) in enumerate(zip(parts, parts[1:])))
            parts[at : at + 2] = [parts[at] + parts[at + 1]]
        return parts[0], parts[1]

    def edge(self, token: str, side: int) -> list[tuple[str, int]]:
        """What stands at the left (0) or right (1) end of ``token`` while it is merged.

        From single byte to whole token, each with the rank of the merge that ends it.
        """
        known = self.edges.get((token, side))
        if known is None:
            known = [(token, len(self.ranks))]
            while len(token) > 1:
                rank, token = self.ranks[token], self.halves(token)[side]
                known.append((token, rank))
            known.reverse()
            self.edges[known[-1][0], side] = known
        return known

    def compatible(self, left: str, right: str) -> bool:
        """Whether merging ``left + right`` gives just these two tokens.

        It does unless, at some time, the parts on both sides of the border make
        a token of lower rank than the merges that end either part. Of equal
        ranks the leftmost merge comes first.
        """
        if len(self.pairs) >= REMEMBERED:
            self.pairs.clear()
        before, after, i, j = self.edge(left, 1), self.edge(right, 0), 0, 0
        while True:
            (a, a_ends), (b, b_ends) = before[i], after[j]
            across = self.ranks.get(a + b, len(self.ranks))
            if across < a_ends and across <= b_ends:
                break
            if i + 1 == len(before) and j + 1 == len(after):
                self.pairs[left, right] = True
                return True
            i, j = (i + 1, j) if a_ends <= b_ends and i + 1 < len(before) else (i, j + 1)
        self.pairs[left, right] = False
        return False

    def shorter(self, text: str) -> str:
        """The longest token that ``text`` begins with, ``text`` itself excluded; or nothing."""
        known = self.prefixes.get(text)
        if known is None:
            known = self.prefixes[text] = next((text[:n] for n in range(len(text) - 1, 0, -1) if text[:n] in self.ranks), "")
        return known

    def longest(self, text: str) -> str:
        """The longest token that ``text`` begins with."""
        reached = text[: self.automaton.longest_prefix(text)]
        return reached if reached in self.ranks else self.shorter(reached)

    def encode_piece(self, piece: str) -> list[int]:
        """Ranks of the tokens of one piece of the split pattern, given as Latin-1 text."""
        if piece in self.ranks:
            return [self.ranks[piece]]
        pairs, end, at, dead = self.pairs, len(piece), 0, set()
        taken: list[str] = []
        last, token = "", self.longest(piece[: self.widest])
        while at < end:
            while token:
                if at + len(token) not in dead:
                    fits = not last or pairs.get((last, token))
                    if fits or fits is None and self.compatible(last, token):
                        break
                token = self.shorter(token)
            if token:
                taken.append(token)
                at += len(token)
                last, token = token, self.longest(piece[at : at + self.widest])
            else:  # nothing can follow here: replace the last token by a shorter one
                dead.add(at)
                at -= len(taken.pop())
                last, token = taken[-1] if taken else "", self.shorter(last)
        return [self.ranks[t] for t in taken]

    def encode(self, text: str) -> np.ndarray:
        """Ranks of the tokens of a whole text."""
        return np.frombuffer(b"".join(map(self.pieces.__getitem__, _split(text))), dtype=np.int32)

    def decode(self, ids: list[int]) -> bytes:
        return "".join(map(self.tokens.__getitem__, ids)).encode("latin-1")


_split = regex.compile(SPLIT_PATTERN).findall


def parse_ranks(lines: bytes) -> dict[bytes, int]:
    """A rank file's lines: the token in Base64 and its rank."""
    return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines.splitlines())}


@lru_cache(maxsize=2)
def _loaded(lines: bytes) -> BytePairs:
    return BytePairs(parse_ranks(lines))


def _lists(parts: list[np.ndarray]) -> pa.Array:
    ends = np.cumsum([0, *map(len, parts)])
    return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(np.concatenate([np.zeros(0, np.int32), *parts])))


class Tokenizer:
    """Column functions of one rank file, read on the driver and broadcast once (about 1 MB)."""

    def __init__(self, spark: SparkSession, rank_file: str):
        with open(rank_file, "rb") as f:
            lines = spark.sparkContext.broadcast(f.read())

        @F.arrow_udf("array<int>")
        def encode(texts: pa.Array) -> pa.Array:
            coder = _loaded(lines.value)
            return _lists([coder.encode(text.as_py() or "") for text in texts])

        @F.arrow_udf("binary")
        def decode(ids: pa.Array) -> pa.Array:
            coder = _loaded(lines.value)
            return pa.array([coder.decode(x.as_py() or []) for x in ids], pa.binary())

        @F.arrow_udf("struct<token_ids:array<int>,decoded:binary>")
        def there_and_back(texts: pa.Array) -> pa.Array:
            coder = _loaded(lines.value)
            parts = [coder.encode(text.as_py() or "") for text in texts]
            decoded = pa.array([coder.decode(ids.tolist()) for ids in parts], pa.binary())
            return pa.StructArray.from_arrays([_lists(parts), decoded], names=["token_ids", "decoded"])

        self._lines, self._encode, self._decode, self._there_and_back = lines, encode, decode, there_and_back

    def encode(self, text: Column | str) -> Column:
        """Token ids of whole texts, special tokens not recognised; null counts as empty."""
        return self._encode(text)

    def decode(self, ids: Column | str) -> Column:
        """The bytes that token ids stand for; null counts as no ids."""
        return self._decode(ids)

    def there_and_back(self, text: Column | str) -> Column:
        """``token_ids`` of whole texts and the bytes ``decoded`` from them.

        Asking for ``encode(text)`` and ``decode(encode(text))`` side by side encodes twice.
        """
        return self._there_and_back(text)

    def replace_texts(self, documents: DataFrame, text_col: str = "text") -> DataFrame:
        """``documents`` with ``token_ids`` and ``round_trip`` in place of the texts.

        ``round_trip`` tells whether the ids decode to the text. That is found where the
        text is encoded, so no decoded text is moved. Columns that already have one of
        these names are replaced.
        """
        lines, made = self._lines, "token_ids array<int>, round_trip boolean"
        others = [c for c in documents.columns if c not in (text_col, "token_ids", "round_trip")]
        result = documents.select(*(F.col(f"`{c}`") for c in others)).schema

        def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            coder = _loaded(lines.value)
            for batch in batches:
                for start in range(0, len(batch), STEP):
                    *kept, texts = batch.slice(start, STEP).columns
                    plain = [text.as_py() or "" for text in texts]
                    parts = [coder.encode(text) for text in plain]
                    same = [coder.decode(ids.tolist()) == text.encode() for ids, text in zip(parts, plain)]
                    yield pa.RecordBatch.from_arrays([*kept, _lists(parts), pa.array(same)], [*others, "token_ids", "round_trip"])

        rows = documents.select(*(F.col(f"`{c}`") for c in [*others, text_col]))
        return rows.mapInArrow(encode, StructType([*result, *StructType.fromDDL(made)]))


def tokenized(documents: DataFrame, rank_file: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Id, ``token_ids`` and ``decoded`` bytes of every row; other columns are not read."""
    coded = Tokenizer(documents.sparkSession, rank_file).there_and_back(F.col(text_col))
    return documents.select(id_col, coded["token_ids"].alias("token_ids"), coded["decoded"].alias("decoded"))


def token_digests(documents: DataFrame, rank_file: str | None = None) -> DataFrame:
    """Per document its number of tokens and digests of its ids and decoded bytes.

    The default rank file lies in the folder that the environment variable
    ``TOKENIZER_DIR`` names.
    """
    coded = tokenized(documents, rank_file or os.path.join(os.environ["TOKENIZER_DIR"], RANK_FILE))
    return coded.select("doc_id", F.size("token_ids").cast("long").alias("n_tokens"),
                        F.sha2(F.array_join("token_ids", ","), 256).alias("ids_sha256"),
                        F.sha2("decoded", 256).alias("decoded_sha256"))


def document_tokens(spark: SparkSession, tables: str) -> DataFrame:
    """Token counts and digests of all stored documents."""
    return token_digests(read_table(spark, tables, "documents"))
