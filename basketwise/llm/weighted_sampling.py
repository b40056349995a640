"""Document fingerprints by consistent weighted sampling, with Spark expressions only.

A text's terms are its pairs of neighbouring words, weighted by how often they occur.
For every sample each term draws, from a hash of itself and the sample's number, two
Gamma(2, 1) variables and a uniform one.  They fix a level just below the term's weight
and a value; the term with the least value is the sample, together with its level.  Two
texts draw the same sample with a probability equal to the generalised Jaccard
similarity of their weights (sum of minima over sum of maxima), so the share of equal
samples in two fingerprints estimates it.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SAMPLES = 64
_TABLE_BITS = 8
_WHITE_SPACE = " \t\n\x0b\f\r"


def gamma_quantiles(steps: int) -> np.ndarray:
    """Values of the Gamma(2, 1) distribution at the middle of ``steps`` equal shares."""
    share = (np.arange(steps) + 0.5) / steps
    low, high = np.zeros(steps), np.full(steps, 64.0)
    for _ in range(60):
        middle = (low + high) / 2
        below = 1 - (1 + middle) * np.exp(-middle) < share
        low, high = np.where(below, middle, low), np.where(below, high, middle)
    return low


def term_weights(texts: DataFrame, keys: list[str], text_col: str) -> DataFrame:
    """``keys``, term (a hash) and its number of occurrences in the text."""
    words = F.split(F.btrim(F.coalesce(text_col, F.lit("")), F.lit(_WHITE_SPACE)), r"[ \t-\r]+")
    pairs = texts.select(*keys, words.alias("__words")).select(
        *keys, F.explode(F.arrays_zip(F.col("__words").alias("word"), F.concat(F.array(F.lit("")), "__words").alias("before"))).alias("pair")
    )
    terms = pairs.filter("pair.word is not null").select(*keys, F.xxhash64("pair.before", "pair.word").alias("term"))
    return terms.groupBy(*keys, "term").agg(F.count("*").alias("weight"))


def _sample(number: int) -> Column:
    """A term's draw for one sample: its value in the high bits, a tag of term and level in the low 24."""
    steps = (1 << _TABLE_BITS) - 1
    h = F.xxhash64("term", F.lit(number))
    scale = F.get("__gamma", h.bitwiseAND(steps).cast("int"))
    value = F.get("__log_gamma", F.shiftright(h, _TABLE_BITS).bitwiseAND(steps).cast("int"))
    uniform = F.shiftright(h, 2 * _TABLE_BITS).bitwiseAND((1 << 20) - 1) / F.lit(float(1 << 20))
    # a term that occurs once is always at level 0
    level = F.when(F.col("__log_weight") == 0, F.lit(0).cast("long")).otherwise(
        F.floor(F.col("__log_weight") / scale + uniform)
    )
    least = value - scale * (level - uniform + 1)
    tag = (F.shiftrightunsigned(h, 40) + level * 40503).bitwiseAND((1 << 24) - 1)
    return F.shiftleft(((least + 256) * F.lit(float(1 << 28))).cast("long"), 24).bitwiseOR(tag)


def fingerprints(texts: DataFrame, keys: list[str], text_col: str = "text", samples: int = SAMPLES) -> DataFrame:
    """``keys`` and ``samples``: the text's samples as an array of longs.

    ``keys`` name a row; rows with equal keys are taken as one text.  Null texts and texts
    without words get the fingerprint of the empty text.  Equal texts have equal
    fingerprints.  If ``texts`` is already partitioned by some of ``keys``, nothing is shuffled.
    """
    gamma = gamma_quantiles(1 << _TABLE_BITS)
    drawn = term_weights(texts, keys, text_col).select(
        *keys, "term", F.log(F.col("weight")).alias("__log_weight"),
        F.lit(gamma.tolist()).alias("__gamma"), F.lit(np.log(gamma).tolist()).alias("__log_gamma"),
    )
    least = drawn.groupBy(*keys).agg(*(F.min(_sample(i)).alias(f"__s{i}") for i in range(samples)))
    return least.select(*keys, F.array(*(F.col(f"__s{i}") for i in range(samples))).alias("samples"))


def likeness(one: Column, other: Column) -> Column:
    """Share of equal samples: the estimated similarity of two texts, 0 to 1."""
    return F.size(F.filter(F.zip_with(one, other, lambda a, b: a == b), lambda same: same)) / F.size(one)


def fingerprint_text(samples: Column) -> Column:
    """A fingerprint as text: eight hex digits per sample."""
    digits = F.transform(samples, lambda s: F.lpad(F.lower(F.hex(s.bitwiseAND(0xFFFFFFFF))), 8, "0"))
    return F.array_join(digits, "")
