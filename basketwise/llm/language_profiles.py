"""Language identification by rank-order n-gram profiles.

A language's profile lists its most frequent letter n-grams (one to three
letters, word ends included) by rank.  A document is profiled the same way and
compared with every language by the out-of-place distance: the sum, over the
document's n-grams, of how far each is from its rank in the language's profile,
with a fixed penalty for an n-gram the language lacks.  The nearest language wins.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from basketwise.llm.corpus import corpus_table, id_fold

PROFILE_SIZE = 400
UNDETERMINED = "und"
LEAST_TEXTS = 50  # fewer texts do not show how far apart those of a language are
HELD_OUT_FOLD, FOLDS = 2, 4


@cache
def _is_letter() -> np.ndarray:
    return np.fromiter((chr(c).isalpha() for c in range(0x110000)), dtype=bool, count=0x110000)


def gram_counts(text: str | None) -> tuple[np.ndarray, np.ndarray]:
    """Codes and counts of the one- to three-letter n-grams of a text.

    Letters are lower-cased; everything between words counts as one blank.  A code
    packs the length and a number from 1 to 1023 per letter into 32 bits (letters beyond
    U+03FE share numbers, which only blurs ranks); 0 is the blank.
    """
    if not text:
        return np.empty(0, np.uint32), np.empty(0, np.int64)
    chars = np.frombuffer(text.lower().encode("utf-32-le", "replace"), dtype=np.uint32)
    letter = _is_letter()[chars]
    if not letter.any():
        return np.empty(0, np.uint32), np.empty(0, np.int64)
    keep = letter.copy()
    keep[1:] |= letter[:-1]  # the first character after a word stands for the blank
    code = np.where(letter, chars % np.uint32(1023) + np.uint32(1), np.uint32(0))[keep]
    code = np.concatenate([np.zeros(1, np.uint32), code, np.zeros(1, np.uint32)])
    ten = np.uint32(10)
    pairs = (code[:-1] << ten) | code[1:]
    triples = (pairs[:-1] << ten) | code[2:]
    grams = np.concatenate([
        code[code > 0] | np.uint32(1 << 30),
        pairs[pairs > 0] | np.uint32(2 << 30),
        triples[(triples & np.uint32(0xFFC00)) > 0] | np.uint32(3 << 30),
    ])
    return np.unique(grams, return_counts=True)


def top_grams(text: str | None, size: int = PROFILE_SIZE) -> np.ndarray:
    """The most frequent n-grams of a text, most frequent first; ties by code."""
    codes, counts = gram_counts(text)
    order = np.lexsort((codes, -counts))[:size]
    return codes[order]


@dataclass(frozen=True)
class LanguageProfiles:
    """Ranks of every profiled n-gram in every language."""

    languages: tuple[str, ...]
    codes: np.ndarray  # sorted
    ranks: np.ndarray  # one row per language; PROFILE_SIZE where it lacks the n-gram

    def identify(self, text: str | None) -> tuple[str, float]:
        """The nearest language and the likeness (1: same ranks, 0: nothing shared)."""
        grams = top_grams(text)
        if not len(grams) or not self.languages:
            return UNDETERMINED, 0.0
        at = np.minimum(np.searchsorted(self.codes, grams), len(self.codes) - 1)
        known = self.codes[at] == grams
        ranks = np.where(known, self.ranks[:, at], PROFILE_SIZE)
        apart = np.where(ranks < PROFILE_SIZE, np.abs(ranks - np.arange(len(grams))), PROFILE_SIZE).mean(axis=1)
        best = int(apart.argmin())
        return self.languages[best], float(1 - apart[best] / PROFILE_SIZE)


def learn_profiles(labelled: DataFrame, text_col: str = "text", lang_col: str = "lang") -> LanguageProfiles:
    """Profiles of all languages in ``lang_col``, from every row with a text and a language.

    Tasks sum the counts of their rows before anything is shuffled; the driver gets
    ``PROFILE_SIZE`` n-grams per language.
    """

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in batches:
            for lang, texts in rows.groupby("lang")["text"]:
                parts = [gram_counts(t) for t in texts]
                codes, which = np.unique(np.concatenate([p[0] for p in parts]), return_inverse=True)
                n = np.bincount(which, weights=np.concatenate([p[1] for p in parts]), minlength=len(codes))
                yield pd.DataFrame({"lang": lang, "gram": codes.astype(np.int64), "n": n.astype(np.int64)})

    rows = labelled.select(F.col(lang_col).cast("string").alias("lang"), F.col(text_col).alias("text")).dropna()
    totals = rows.mapInPandas(count, "lang string, gram long, n long").groupBy("lang", "gram").agg(F.sum("n").alias("n"))
    by_count = Window.partitionBy("lang").orderBy(F.desc("n"), "gram")
    top = (
        totals.withColumn("rank", F.row_number().over(by_count) - 1)
        .filter(F.col("rank") < PROFILE_SIZE)
        .select("lang", "gram", "rank")
        .toPandas()
    )
    languages = tuple(sorted(top["lang"].unique()))
    codes = np.unique(top["gram"].to_numpy(dtype=np.uint32))
    ranks = np.full((len(languages), len(codes)), PROFILE_SIZE, dtype=np.int64)
    row = top["lang"].map({name: i for i, name in enumerate(languages)}).to_numpy(dtype=np.int64)
    ranks[row, np.searchsorted(codes, top["gram"].to_numpy(dtype=np.uint32))] = top["rank"]
    return LanguageProfiles(languages, codes, ranks)


def identify_languages(
    docs: DataFrame, profiles: LanguageProfiles, text_col: str = "text", lang_out: str = "lang_pred", score_out: str = "score"
) -> DataFrame:
    """``docs`` with two more columns: the language of each text and its likeness.

    Texts that are null or have no letter get ``und`` and 0.  Equal texts get equal
    answers; existing columns of the two output names are replaced.
    """

    @F.pandas_udf("lang string, score double")
    def identify(texts: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([profiles.identify(t) for t in texts], columns=["lang", "score"])

    found = docs.withColumn("__identified", identify(F.col(text_col)))
    return found.withColumns(
        {lang_out: F.col("__identified.lang"), score_out: F.col("__identified.score")}
    ).drop("__identified")


def likeness_limits(
    labelled: DataFrame, profiles: LanguageProfiles, text_col: str = "text", lang_col: str = "lang"
) -> dict[str, float]:
    """The likeness per language below which a text is in none of the profiled languages.

    It is half of what texts with a label typically reach, or less where they scatter
    widely.  Languages with few such texts share the lowest limit of the others.
    """
    texts = labelled.filter(F.col(lang_col).isNotNull()).select(F.col(text_col).alias("text"))
    scored = identify_languages(texts, profiles, "text", "lang", "score").select("lang", "score").filter("score > 0")
    spread = scored.groupBy("lang").agg(F.count("*").alias("n"), F.percentile_approx("score", [0.05, 0.5]).alias("q"))
    limits = {r.lang: min(r.q[1] / 2, r.q[1] - 4 * (r.q[1] - r.q[0])) for r in spread.collect() if r.n >= LEAST_TEXTS}
    lowest = min(limits.values(), default=0.0)
    return {lang: limits.get(lang, lowest) for lang in profiles.languages}


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The predicted language of every document, learned without the held-out quarter."""
    docs = corpus_table(spark, data_dir, "documents").select("doc_id", "text", "lang")
    docs = docs.withColumn("held_out", id_fold("doc_id", FOLDS) == HELD_OUT_FOLD)
    profiles = learn_profiles(docs.filter(~F.col("held_out")))
    return identify_languages(docs, profiles).select("doc_id", "held_out", "lang_pred", "score")
