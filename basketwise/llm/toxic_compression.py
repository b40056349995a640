"""Toxicity by compression distance.

Two zstandard dictionaries are built: one from toxic text, one from ordinary
text.  Each window of a document (a word with its boundaries) is compressed with
both.  A window that the toxic dictionary shortens clearly more than the ordinary
one is toxic, also if the toxic dictionary covers only most of it: inflected and misspelt
insults compress well too.  How much "clearly" and "most" are, and how sure one or more such
windows make a document toxic, is calibrated on labelled documents kept apart from those
the dictionaries come from.

Labels mark whole documents, most of whose words are harmless.  The toxic text is
therefore the words that occur in toxic documents far more often than chance
allows (a Chernoff bound on the binomial tail, corrected for the number of words).  A passage
copied into many documents is evidence only once: words count per pair of neighbours.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pandas as pd
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basketwise.llm.corpus import BoundedCache, corpus_table, id_fold
from basketwise.sources.sinks import materialize

HELD_OUT_FOLD, FOLDS = 0, 5
MAX_LABELLED = 20_000  # labelled documents used for fitting
MAX_TOXIC_WORDS = 2_000
ORDINARY_WORDS = 4_000
MARGINS = range(3, 9)
WHOLE_MATCH_BYTES = 3
UNCOVERED_SHARES = (0.0, 0.1, 0.2, 0.3)  # of a word's letters
CLEAN_HIT_LIMIT = 0.001  # share of clean documents that partial matches may newly hit
_WORD = re.compile(r"[^\W\d_]{3,}")
_SPREAD = np.uint32(0x9E3779B1)


def spelled(text: str) -> bytes:
    """Four unlike bytes per letter: a letter no dictionary covers then costs four bytes,
    while a match costs as much as ever, so even a short word shows a clear difference."""
    return (np.frombuffer(text.encode("utf-32-le", "replace"), dtype=np.uint32) * _SPREAD).tobytes()


# Both dictionaries end with this mark and every window is framed by it, so the fixed
# cost of a compressed frame is paid alike and the lengths differ by the word alone.
_FRAME = spelled("0=;#")


@dataclass(frozen=True)
class CompressionClassifier:
    """Two dictionaries, the limits of a toxic window, and a probability per number of such windows.

    ``margin`` is the number of bytes that the toxic dictionary must save over the ordinary one,
    ``uncovered`` the share of a word's letters that it may leave uncovered.
    """

    toxic_text: bytes
    ordinary_text: bytes
    margin: int = 3
    uncovered: float = 0.0
    probability: tuple[float, ...] = (0.0, 1.0)

    def windows(self) -> BoundedCache:
        """Per word: bytes by which the toxic dictionary compresses it better, and the share it leaves uncovered."""

        def compressor(text: bytes) -> zstandard.ZstdCompressor:
            return zstandard.ZstdCompressor(
                dict_data=zstandard.ZstdCompressionDict(text + _FRAME, dict_type=zstandard.DICT_TYPE_RAWCONTENT),
                compression_params=zstandard.ZstdCompressionParameters.from_level(
                    19, format=zstandard.FORMAT_ZSTD1_MAGICLESS, window_log=19,
                    write_content_size=False, write_checksum=False, write_dict_id=False,
                ),
            )

        toxic, ordinary = compressor(self.toxic_text), compressor(self.ordinary_text)
        whole_match = len(toxic.compress(_FRAME + spelled("  ") + _FRAME)) + WHOLE_MATCH_BYTES

        def compare(word: str) -> tuple[int, float]:
            spelled_word = spelled(word)
            window = _FRAME + spelled(" ") + spelled_word + spelled(" ") + _FRAME
            length = len(toxic.compress(window))
            missing = max(0, length - whole_match) / len(spelled_word)
            if missing > UNCOVERED_SHARES[-1]:  # no limit lets such a window be toxic
                return 0, missing
            return len(ordinary.compress(window)) - length, missing

        return BoundedCache(compare)

    def score(self, hits: int) -> float:
        return self.probability[min(hits, len(self.probability) - 1)]


def text_words(text: str | None) -> list[str]:
    """Lower-cased words of three letters or more."""
    return _WORD.findall(text.lower()) if text else []


def _binomial_evidence(hits, trials, rate: float):
    """Chernoff bound: minus the log probability of so many hits by chance."""
    share = F.least(F.greatest(hits / trials, F.lit(1e-9)), F.lit(1 - 1e-9))
    return F.when(
        share > rate, trials * (share * F.log(share / rate) + (1 - share) * F.log((1 - share) / (1 - rate)))
    ).otherwise(0.0)


def _hits(docs: DataFrame, model: CompressionClassifier, out: str, limits: list[tuple[int, float]]) -> DataFrame:
    """``docs`` (__text, ...) with the number of toxic windows under each of ``limits`` (margin, uncovered)."""
    least, most = min(m for m, _ in limits), max(u for _, u in limits)

    @F.pandas_udf("array<int>")
    def count(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        windows = model.windows()
        for texts in batches:
            out = []
            for text in texts:
                found = [w for w in map(windows.__getitem__, text_words(text)) if w[0] >= least and w[1] <= most]
                out.append([sum(gain >= m and missing <= u for gain, missing in found) for m, u in limits])
            yield pd.Series(out)

    return docs.withColumn(out, count("__text"))


def fit_classifier(labelled: DataFrame) -> CompressionClassifier:
    """Fit on ``labelled`` (__id, __text, __toxic 0/1); three quarters build the dictionaries."""
    labelled = materialize(labelled.filter("__toxic is not null"), "toxicity-fit")
    part = F.pmod(F.xxhash64("__id"), F.lit(4))
    building = labelled.filter(part != 0)
    size = building.agg(F.count("*").alias("n"), F.sum("__toxic").alias("toxic")).first()
    if not size.toxic or size.toxic == size.n:
        rate = float(bool(size.toxic)) if size.n else 0.0
        return CompressionClassifier(b"", b"", probability=(rate, rate))
    lower = F.lower(F.translate("__text", "İ", "I"))
    words = building.select("__toxic", F.regexp_extract_all(lower, F.lit(r"(\p{L}{3,})"), F.lit(1)).alias("words"))
    beside = F.arrays_zip(
        F.concat(F.array(F.lit("")), "words").alias("before"), F.col("words").alias("word"),
        F.slice("words", 2, F.greatest(F.size("words"), F.lit(1))).alias("after"),
    )
    uses = words.select("__toxic", F.inline(beside)).filter("word is not null").groupBy("before", "word", "after")
    counts = materialize(
        uses.agg(F.avg("__toxic").alias("toxic")).groupBy("word").agg(F.count("*").alias("n"), F.sum("toxic").alias("toxic")),
        "toxicity-words",
    )
    rate = size.toxic / size.n
    evidence = _binomial_evidence(F.col("toxic"), F.col("n"), rate)
    needed = math.log(max(2, counts.count())) + math.log(20)
    toxic = counts.filter(evidence > needed).orderBy(F.desc(evidence), "word").limit(MAX_TOXIC_WORDS)
    toxic_words = [r.word for r in toxic.select("word").collect()]
    common = counts.filter(F.col("toxic") <= 2 * rate * F.col("n")).orderBy(F.desc("n"), "word").limit(ORDINARY_WORDS)
    ordinary_words = [r.word for r in common.select("word").collect()]
    toxic_text, ordinary_text = (
        spelled("".join(f" {word} " for word in reversed(words))) for words in (toxic_words, ordinary_words)
    )
    model = CompressionClassifier(toxic_text, ordinary_text)
    return _calibrated(model, labelled.filter(part == 0))


def _calibrated(model: CompressionClassifier, kept_apart: DataFrame) -> CompressionClassifier:
    """Choose the margin with the fewest errors, then how much may stay uncovered, then the probabilities."""
    top, limits = 3, [(m, u) for m in MARGINS for u in UNCOVERED_SHARES]
    hits = _hits(kept_apart, model, "__hits", limits)
    tables = hits.select("__toxic", F.posexplode("__hits").alias("limit", "hits")).groupBy(
        "limit", F.least("hits", F.lit(top)).alias("hits")
    ).agg(F.count("*").alias("n"), F.sum("__toxic").alias("toxic")).collect()
    cells = {limit: {r.hits: (r.n, r.toxic) for r in tables if r.limit == i} for i, limit in enumerate(limits)}

    def chances(limit: tuple[int, float]) -> tuple[float, ...]:
        chance = [0.0] * (top + 1)
        for k in range(top + 1):
            n, toxic = cells[limit].get(k, (0, 0))
            prior = 0.02 if k == 0 else min(0.6 + 0.15 * k, 0.95)
            chance[k] = max((toxic + 2 * prior) / (n + 2), chance[k - 1] if k else 0.0)
        return tuple(chance)

    def errors(margin: int) -> int:
        chance = chances((margin, 0.0))
        return sum((n - t) if chance[k] >= 0.5 else t for k, (n, t) in cells[margin, 0.0].items())

    def clean_hits(limit: tuple[int, float]) -> int:
        return sum(n - t for k, (n, t) in cells[limit].items() if k)

    margin = min(MARGINS, key=errors)
    clean = sum(n - t for n, t in cells[margin, 0.0].values())
    allowed = clean_hits((margin, 0.0)) + CLEAN_HIT_LIMIT * clean
    uncovered = max(u for u in UNCOVERED_SHARES if clean_hits((margin, u)) <= allowed)
    return replace(model, margin=margin, uncovered=uncovered, probability=chances((margin, uncovered)))


def score_toxicity(docs: DataFrame, model: CompressionClassifier, text_col: str = "text") -> DataFrame:
    """``docs`` with ``score`` (0 to 1), ``predicted`` (1 from 0.5 on) and ``toxic_windows``.

    Null and empty texts have no windows and get the score of a document without
    toxic windows.  Every window of a text counts.
    """
    chance = F.array(*(F.lit(float(p)) for p in model.probability))
    scored = _hits(docs.withColumn("__text", F.col(text_col)), model, "__hits", [(model.margin, model.uncovered)])
    return (
        scored.withColumn("toxic_windows", F.col("__hits")[0])
        .withColumn("score", F.get(chance, F.least("toxic_windows", F.lit(len(model.probability) - 1))))
        .withColumn("predicted", (F.col("score") >= 0.5).cast("int"))
        .drop("__text", "__hits")
    )


def labelled_sample(docs: DataFrame, labels: DataFrame, limit: int = MAX_LABELLED) -> DataFrame:
    """At most ``limit`` labelled documents, chosen by a hash of their ids."""
    chosen = labels.filter("toxic is not null").select(F.col("doc_id").alias("__id"), F.col("toxic").alias("__toxic"))
    chosen = chosen.orderBy(F.xxhash64("__id"), "__id").limit(limit)
    texts = docs.select(F.col("doc_id").alias("__id"), F.col("text").alias("__text"))
    return texts.join(F.broadcast(chosen), "__id")


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """The toxicity score of every document, learned without the held-out fifth."""
    docs = corpus_table(spark, data_dir, "documents").select("doc_id", "text")
    labels = corpus_table(spark, data_dir, "labels").filter(id_fold("doc_id", FOLDS) != HELD_OUT_FOLD)
    model = fit_classifier(labelled_sample(docs, labels))
    scored = score_toxicity(docs, model).withColumn("held_out", id_fold("doc_id", FOLDS) == HELD_OUT_FOLD)
    return scored.select("doc_id", "held_out", "score", "predicted", "toxic_windows")
