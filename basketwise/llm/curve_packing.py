"""Packing documents into training sequences along a space-filling curve.

Every document is tokenised and its hashed token vector projected to three
dimensions.  The position of that point on a Hilbert curve orders the documents, so
neighbours in a sequence are alike.  Spark sorts the documents by range of curve
positions; each task then lays its documents end to end and cuts the stream into full
sequences.  What is left at the end of a task is cut into sequences whose lengths are
powers of two, which need no padding either.
"""

from __future__ import annotations

import json
from collections.abc import Iterator
from functools import lru_cache
from zlib import crc32

import numpy as np
import pandas as pd
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basketwise.llm.bpe_table import PIECE, byte_letters, default_vocabulary, read_vocabulary
from basketwise.llm.corpus import corpus_table
from basketwise.llm.word_hashes import mix
from basketwise.sources.sinks import materialize

SEQUENCE_TOKENS = 2048
END_OF_DOCUMENT = 1
DIMENSIONS, CURVE_BITS = 3, 16
# Longer documents travel in several rows, so ranges with equal numbers of rows hold much
# the same number of tokens.
ROW_TOKENS = 4096


@lru_cache(maxsize=2)
def _tokenizer(vocabulary: str) -> tiktoken.Encoding:
    parsed, letters = json.loads(vocabulary), byte_letters()
    special = {t["content"]: t["id"] for t in parsed.get("added_tokens", [])}
    ranks = {bytes(letters[c] for c in t): i for t, i in parsed["model"]["vocab"].items() if t not in special}
    return tiktoken.Encoding("corpus", pat_str=PIECE.pattern, mergeable_ranks=ranks, special_tokens=special)


@lru_cache(maxsize=2)
def _projection(size: int) -> np.ndarray:
    """A fixed pseudo-random direction per token: hashing and projecting in one step."""
    hashes = mix(np.arange(1, size * DIMENSIONS + 1, dtype=np.uint64))
    return (hashes / 2.0**63 - 1).reshape(size, DIMENSIONS).astype(np.float32)


def hilbert_positions(points: np.ndarray, bits: int) -> np.ndarray:
    """Positions on the Hilbert curve of integer points (one row each, ``bits`` bits a coordinate).

    The curve's cells are turned and mirrored level by level (Skilling's transform), then
    the bits of all coordinates are interleaved.
    """
    x = points.astype(np.int64).T.copy()
    last = len(x) - 1
    for level in range(bits - 1, 0, -1):
        low = (1 << level) - 1
        for i in range(last + 1):
            set_here = (x[i] >> level) & 1 == 1
            swap = np.where(set_here, 0, (x[0] ^ x[i]) & low)
            x[0] ^= np.where(set_here, low, swap)
            if i:
                x[i] ^= swap
    for i in range(1, last + 1):
        x[i] ^= x[i - 1]
    flip = np.zeros_like(x[0])
    for level in range(bits - 1, 0, -1):
        flip ^= np.where((x[last] >> level) & 1 == 1, (1 << level) - 1, 0)
    x ^= flip
    position = np.zeros_like(x[0])
    for level in range(bits - 1, -1, -1):
        for i in range(last + 1):
            position = (position << 1) | ((x[i] >> level) & 1)
    return position


def tokenised(docs: DataFrame, vocabulary: str) -> DataFrame:
    """(id, start, total, ids, x0, x1, x2) of ``docs`` (id, text).

    ``ids`` are 16- or 32-bit ids from token ``start`` on, x0 to x2 the whole document's
    projected vector.
    """

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encoding = _tokenizer(vocabulary)
        directions = _projection(encoding.n_vocab)
        width = "<u2" if encoding.n_vocab <= 1 << 16 else "<u4"
        for rows in batches:
            ids = [encoding.encode_to_numpy(t or "", allowed_special="all") for t in rows["text"]]
            spots = [directions[i].mean(axis=0) if len(i) else np.zeros(DIMENSIONS) for i in ids]
            ids = [np.append(i, END_OF_DOCUMENT).astype(width) for i in ids]
            yield pd.DataFrame(
                [
                    (key, at, len(i), i[at : at + ROW_TOKENS].tobytes(), *spot)
                    for key, i, spot in zip(rows["id"], ids, spots)
                    for at in range(0, len(i), ROW_TOKENS)
                ],
                columns=["id", "start", "total", "ids", *(f"x{k}" for k in range(DIMENSIONS))],
            )

    columns = ", ".join(f"x{k} double" for k in range(DIMENSIONS))
    return docs.mapInPandas(run, f"id {docs.schema['id'].dataType.simpleString()}, start long, total long, ids binary, {columns}")


def on_curve(points: DataFrame) -> DataFrame:
    """``points`` with ``position``: each coordinate scaled by its mean and spread over all rows."""
    spots = [f"x{k}" for k in range(DIMENSIONS)]
    stats = points.agg(*(f(c).alias(f"{f.__name__}_{c}") for c in spots for f in (F.avg, F.stddev_pop))).first()
    mean = np.array([stats[f"avg_{c}"] or 0.0 for c in spots])
    spread = np.array([stats[f"stddev_pop_{c}"] or 1.0 for c in spots])

    @F.pandas_udf("long")
    def position(*coordinates: pd.Series) -> pd.Series:
        scaled = (np.column_stack(coordinates) - mean) / spread
        cells = np.clip((scaled + 4) / 8, 0, 1) * ((1 << CURVE_BITS) - 1)
        return pd.Series(hilbert_positions(cells, CURVE_BITS))

    return points.withColumn("position", position(*spots)).drop(*spots)


def _cut(pieces: list[tuple], lengths: list[int]) -> tuple[list[tuple], list[tuple]]:
    """Fill sequences of the given lengths with ``pieces`` (id, start, ids, total); the rest stays."""
    rows, at = [], 0
    pieces = pieces[::-1]
    for number, length in enumerate(lengths):
        at = 0
        while at < length:
            key, start, ids, total = pieces.pop()
            part = ids[: length - at]
            rows.append((key, start, len(part), crc32(part.astype("<u4").tobytes()), total, number, at))
            at += len(part)
            if len(part) < len(ids):
                pieces.append((key, start + len(part), ids[len(part) :], total))
    return rows, pieces[::-1]


def pack_documents(
    docs: DataFrame, vocabulary: str, id_col: str = "doc_id", text_col: str = "text", length: int = SEQUENCE_TOKENS
) -> DataFrame:
    """One row per piece: which tokens of which document lie where in which sequence.

    Columns: ``id_col``, start, length, ids_crc32, doc_tokens, sequence_id, offset.  Every
    token, and the end mark that closes each document, lies in exactly one piece.  A null
    or empty text is its end mark alone.  ``length`` must be a power of two.
    """
    docs = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    kind = docs.schema["id"].dataType.simpleString()
    points = materialize(tokenised(docs, vocabulary), "packing-tokens")
    ordered = on_curve(points).repartitionByRange("position", "id", "start")
    ordered = ordered.sortWithinPartitions("position", "id", "start")
    names = ["id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset"]

    def pack(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        width = "<u2" if _tokenizer(vocabulary).n_vocab <= 1 << 16 else "<u4"
        first = TaskContext.get().partitionId() << 32  # sequence numbers of different tasks never meet
        waiting: list[tuple] = []

        def rows(lengths: list[int]) -> pd.DataFrame:
            nonlocal waiting, first
            done, waiting = _cut(waiting, lengths)
            out = pd.DataFrame(done, columns=names)
            out["sequence_id"] += first
            first += len(lengths)
            return out

        for batch in batches:
            for key, start, total, ids in batch.itertuples(index=False):
                waiting.append((key, start, np.frombuffer(ids, dtype=width), total))
            full = sum(len(w[2]) for w in waiting) // length
            if full:
                yield rows([length] * full)
        left = sum(len(w[2]) for w in waiting)
        yield rows([1 << k for k in range(length.bit_length(), -1, -1) if left >> k & 1])

    packed = ordered.select("id", "start", "total", "ids").mapInPandas(
        pack, f"id {kind}, start long, length long, ids_crc32 long, doc_tokens long, sequence_id long, offset long"
    )
    return packed.withColumnRenamed("id", id_col)


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents packed into sequences of 2,048 tokens."""
    return pack_documents(corpus_table(spark, data_dir, "documents"), read_vocabulary(default_vocabulary()))
