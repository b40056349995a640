"""Byte-pair encoding and decoding by dynamic programming over prefixes.

Greedy merging is not needed to get the ids that merging yields.  For every prefix
of a piece exactly one token can come last in its encoding.  Going through the
piece once, an Aho-Corasick automaton reports the tokens that end at each
position; the one that is last is found by testing whether it may stand next to
the last token of the prefix before it.  The back-pointers from the end then spell
the ids.  The work is linear in the length of a piece, however long it is.  Short
pieces take the same steps by look-up, remembering the solved prefixes.

Two tokens may stand next to each other if merging would leave them apart: walking
down both tokens' inner edges, no pair of parts across the border may merge earlier
than the merge that hides it.
"""

from __future__ import annotations

import json
import os
import struct
from functools import lru_cache

import ahocorasick
import numpy as np
import pandas as pd
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basketwise.llm.corpus import BoundedCache, corpus_table

VOCABULARY_FILE = "byte_bpe_50k.json"
# The split pattern of the byte-level vocabularies: contractions, words, numbers, other
# signs (each with one leading space), then white space.
PIECE = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")
# Prefixes of pieces up to this many bytes are remembered, since many words share them.
SHORT_PIECE = 32
_PACK, _UNPACK = struct.Struct("<I").pack, struct.Struct("<I").unpack


def default_vocabulary() -> str:
    """The vocabulary file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY_FILE)


def read_vocabulary(path: str) -> str:
    """The vocabulary file (about a megabyte), read on the driver and sent to the tasks."""
    with open(path, encoding="utf-8") as file:
        return file.read()


def byte_letters() -> dict[str, int]:
    """The letter that stands for each byte in the vocabulary file.

    Printable Latin-1 signs stand for themselves, the other bytes for the letters from
    U+0100 on, in order.
    """
    plain = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    other = [b for b in range(256) if b not in set(plain)]
    return {chr(b): b for b in plain} | {chr(0x100 + i): b for i, b in enumerate(other)}


class TableEncoder:
    """Encodes and decodes whole texts with one vocabulary; ids travel as little-endian bytes."""

    def __init__(self, vocabulary: str, cache_limit: int = 200_000):
        """``vocabulary`` is the JSON text of the vocabulary file."""
        parsed = json.loads(vocabulary)
        letters, merges = byte_letters(), parsed["model"]["merges"]
        self.special = {t["content"]: t["id"] for t in parsed.get("added_tokens", [])}
        ids = {t: i for t, i in parsed["model"]["vocab"].items() if t not in self.special}
        self.text_of = {i: bytes(letters[c] for c in t) for t, i in ids.items()}
        self.text_of.update((i, t.encode()) for t, i in self.special.items())
        self._rank: dict[tuple[int, int], int] = {}
        self._made: dict[int, tuple[int, int, int]] = {}  # id: rank of the merge, left and right part
        for rank, merge in enumerate(merges):
            left, right = merge.split(" ") if isinstance(merge, str) else merge
            self._rank[ids[left], ids[right]] = rank
            self._made.setdefault(ids[left + right], (rank, ids[left], ids[right]))
        self._id_of = {self.text_of[i]: i for i in ids.values()}
        self._ends = ahocorasick.Automaton()
        for text, i in self._id_of.items():
            self._ends.add_word(text.decode("latin-1"), (len(text), i))
        self._ends.make_automaton()
        self._apart = BoundedCache(self._stay_apart, cache_limit)
        self._prefixes = BoundedCache(self._encode_prefix, cache_limit)
        self._pieces = BoundedCache(self._encode_piece, cache_limit)
        marks = sorted(map(regex.escape, self.special), key=len, reverse=True)
        self._marks = regex.compile(f"({'|'.join(marks)})") if marks else None

    def _stay_apart(self, pair: tuple[bytes, int]) -> bool:
        """Whether merging leaves the border between two tokens (the left one packed) in place."""
        left, right = _UNPACK(pair[0])[0], pair[1]
        before = len(self._rank)  # a merge across the border counts if it ranks before this
        whole = (-1, -1, -1)
        while True:
            if self._rank.get((left, right), before) < before:
                return False
            made_left, made_right = self._made.get(left, whole), self._made.get(right, whole)
            if made_left[0] == made_right[0] == -1:
                return True
            if made_right[0] >= made_left[0]:  # of equal merges the left-most comes first
                before, right = made_right[0] + 1, made_right[1]
            else:
                before, left = made_left[0], made_left[2]

    def _encode_prefix(self, text: bytes) -> bytes:
        """The ids of a short prefix: those of a shorter one and the last token."""
        for start in range(len(text)):
            token = self._id_of.get(text[start:])
            if token is not None:
                if start == 0:
                    return _PACK(token)
                before = self._prefixes[text[:start]]
                if self._apart[before[-4:], token]:
                    return before + _PACK(token)
        raise ValueError("the vocabulary lacks single bytes")

    def _encode_piece(self, piece: str) -> bytes:
        raw = piece.encode("utf-8", "replace")
        if len(raw) <= SHORT_PIECE:
            return self._prefixes[raw]
        text = raw.decode("latin-1")
        apart = self._apart
        last: list = [None] * len(text)  # the last token of the prefix that ends here
        back = [-1] * len(text)  # where the prefix before that token ends
        for end, (length, token) in self._ends.iter(text):
            if last[end] is None:
                before = end - length
                if before < 0 or (last[before] and apart[last[before], token]):
                    last[end], back[end] = _PACK(token), before
        ids, end = [], len(text) - 1
        while end >= 0:
            ids.append(last[end])
            end = back[end]
        return b"".join(reversed(ids))

    def encode(self, text: str | None) -> bytes:
        """All ids of a text as little-endian unsigned 32-bit integers (null: none).

        The strings of special tokens stand for these tokens.
        """
        if not text:
            return b""
        if self._marks and self._marks.search(text):
            parts = self._marks.split(text)
            return b"".join(
                np.array([self.special[p]], dtype="<u4").tobytes() if i % 2 else self.encode(p) for i, p in enumerate(parts)
            )
        return b"".join(map(self._pieces.__getitem__, PIECE.findall(text)))

    def decode(self, ids: bytes) -> str:
        """The text that the ids spell, special tokens included."""
        tokens = np.frombuffer(ids, dtype="<u4").tolist()
        return b"".join(map(self.text_of.__getitem__, tokens)).decode("utf-8", "replace")


@lru_cache(maxsize=2)
def encoder(vocabulary: str) -> TableEncoder:
    """One encoder per Python worker, kept for all its tasks."""
    return TableEncoder(vocabulary)


def encode_texts(docs: DataFrame, vocabulary: str, text_col: str = "text", out: str = "ids") -> DataFrame:
    """``docs`` with the ids of each text in binary column ``out`` (null and empty: no ids)."""

    @F.pandas_udf("binary")
    def encode(texts: pd.Series) -> pd.Series:
        return texts.map(encoder(vocabulary).encode, na_action=None).astype(object)

    return docs.withColumn(out, encode(F.col(text_col)))


def decode_ids(docs: DataFrame, vocabulary: str, ids_col: str = "ids", out: str = "decoded") -> DataFrame:
    """``docs`` with the text that the ids of ``ids_col`` spell in column ``out``."""

    @F.pandas_udf("string")
    def decode(ids: pd.Series) -> pd.Series:
        return ids.map(encoder(vocabulary).decode).astype(object)

    return docs.withColumn(out, decode(F.col(ids_col)))


def encode_and_decode(docs: DataFrame, vocabulary: str, text_col: str = "text") -> DataFrame:
    """``docs`` with ``ids`` and ``decoded`` from one pass; chained calls would encode every text twice."""

    @F.pandas_udf("ids binary, decoded string")
    def both(texts: pd.Series) -> pd.DataFrame:
        table = encoder(vocabulary)
        ids = [table.encode(text) for text in texts]
        return pd.DataFrame({"ids": ids, "decoded": [table.decode(i) for i in ids]}, dtype=object)

    done = docs.withColumn("__both", both(F.col(text_col)))
    return done.withColumns({"ids": F.col("__both.ids"), "decoded": F.col("__both.decoded")}).drop("__both")


def document_encodings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document the number and digest of its ids, and the digest of their decoded text."""
    vocabulary = read_vocabulary(default_vocabulary())
    docs = corpus_table(spark, data_dir, "documents").select("doc_id", "text")
    both = encode_and_decode(docs, vocabulary)
    return both.select(
        "doc_id",
        (F.length("ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )
