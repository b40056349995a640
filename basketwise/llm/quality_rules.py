"""Quality rules whose cut-offs carry a guarantee against rejecting good text.

Every document gets a handful of ratios that rise with junk (symbols, shouting,
repetition).  A rule rejects a document whose ratio exceeds a
cut-off.  Cut-offs are chosen per stratum (language) from labelled documents:
walking from the most lenient cut-off to stricter ones, a cut-off is accepted
while an exact binomial upper bound on the share of good documents it rejects
stays within the rule's part of ``max_false_rejection``; the walk stops at the
first one that fails.  The error probability is split evenly over all rules and
strata (Bonferroni; the fixed order of the walk needs no further correction), so
with probability ``1 - error_probability`` every stratum keeps its promise.  A
rule that the labels of a stratum cannot certify rejects nothing there.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from basketwise.llm.corpus import corpus_table
from basketwise.llm.word_hashes import run_hashes, word_hashes
from basketwise.sources.sinks import materialize

SYMBOLS = "#*$%&|<>"
SPACES = " \t\n\x0b\x0c\r"
MIN_WORDS = 50
MAX_REPEATED_PERCENT = 50

COUNT_COLUMNS = (
    "n_words", "word_chars", "n_symbols", "n_lines", "n_dup_lines", "n_repeat_words",
    "n_upper", "n_lower",
)

# Ratio per rule; each rises with junk and is 0 for ordinary prose.
RULES = {
    "symbols_per_word": ("n_symbols", "n_words"),
    "upper_case_share": ("n_upper", "n_letters"),
    "repeated_word_share": ("n_repeat_words", "n_words"),
}
# Most lenient first: 1, 0.95 ... 0.05, then down to 0.01.
CUTOFFS = tuple([round(1 - 0.05 * k, 2) for k in range(20)] + [0.04, 0.03, 0.02, 0.01])


def text_counts(text: str | None) -> tuple[int, ...]:
    """The values of ``COUNT_COLUMNS`` for one text (null counts as empty)."""
    if not text:
        return (0,) * len(COUNT_COLUMNS)
    raw = text.encode("utf-8", "replace")
    words = raw.split()
    lines = [line for line in text.split("\n") if line.strip(SPACES)]
    windows = run_hashes(word_hashes(words), 3)
    repeated = 0
    if len(windows) > 1:
        _, which, times = np.unique(windows, return_inverse=True, return_counts=True)
        hit = times[which] > 1
        if hit.any():
            covered = np.zeros(len(words), dtype=bool)
            for shift in range(3):
                covered[shift : shift + len(hit)] |= hit
            repeated = int(covered.sum())
    letters = np.bincount(np.frombuffer(raw, dtype=np.uint8), minlength=256)
    return (
        len(words),
        len(text) - sum(text.count(c) for c in SPACES),
        int(sum(letters[ord(c)] for c in SYMBOLS)),
        len(lines),
        len(lines) - len(set(lines)),
        repeated,
        int(letters[65:91].sum()),
        int(letters[97:123].sum()),
    )


def with_counts(docs: DataFrame, text_col: str) -> DataFrame:
    """``docs`` with one more column per name of ``COUNT_COLUMNS``."""

    @F.pandas_udf(", ".join(f"{c} long" for c in COUNT_COLUMNS))
    def count(texts: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([text_counts(t) for t in texts], columns=COUNT_COLUMNS, dtype="int64")

    counted = docs.withColumn("__counts", count(F.col(text_col)))
    return counted.withColumns({c: F.col(f"__counts.{c}") for c in COUNT_COLUMNS}).drop("__counts")


def failed_base_rules() -> Column:
    """Too short, or mostly repeated passages."""
    return (F.col("n_words") < MIN_WORDS) | (
        100 * F.col("n_repeat_words") > MAX_REPEATED_PERCENT * F.col("n_words")
    )


def rule_value(rule: str) -> Column:
    """The ratio of a rule; 0 where its denominator is 0."""
    over, under = RULES[rule]
    denominator = F.col("n_upper") + F.col("n_lower") if under == "n_letters" else F.col(under)
    return F.when(denominator > 0, F.col(over) / denominator).otherwise(F.lit(0.0))


def binomial_upper_bound(failures: int, trials: int, error: float) -> float:
    """Exact (Clopper-Pearson) upper bound on a rate after ``failures`` in ``trials``."""
    if trials == 0 or failures >= trials:
        return 1.0
    k = np.arange(failures + 1)
    choose = np.array([math.lgamma(trials + 1) - math.lgamma(i + 1) - math.lgamma(trials - i + 1) for i in k])
    low, high = failures / trials, 1.0
    for _ in range(60):
        p = (low + high) / 2
        if p in (0.0, 1.0):
            break
        tail = np.exp(choose + k * math.log(p) + (trials - k) * math.log1p(-p)).sum()
        low, high = (p, high) if tail > error else (low, p)
    return high


def certified_cutoffs(
    counts: DataFrame, good: DataFrame, id_col: str, stratum: Column, max_false_rejection: float, error_probability: float
) -> dict[str, dict[str, float]]:
    """Per stratum and rule, the strictest certified cut-off (absent where none is).

    ``good`` holds the ids of documents labelled good.  Only one row of counts per
    stratum reaches the driver.
    """
    kept = counts.join(good.select(id_col).distinct(), id_col, "left_semi").filter(~failed_base_rules())
    values = kept.select(stratum.alias("stratum"), *(rule_value(r).alias(r) for r in RULES))
    rows = values.groupBy("stratum").agg(
        F.count("*").alias("n"),
        *(F.count_if(F.col(r) > c).alias(f"{r}:{i}") for r in RULES for i, c in enumerate(CUTOFFS)),
    ).collect()
    share = max_false_rejection / len(RULES)
    error = error_probability / max(1, len(RULES) * len(rows))
    chosen: dict[str, dict[str, float]] = {}
    for row in rows:
        for rule in RULES:
            for i, cutoff in enumerate(CUTOFFS):
                if binomial_upper_bound(row[f"{rule}:{i}"], row["n"], error) > share:
                    break
                chosen.setdefault(row["stratum"], {})[rule] = cutoff
    return chosen


def _stratum(column: str) -> Column:
    return F.coalesce(F.col(column).cast("string"), F.lit(""))


def with_verdict(counts: DataFrame, cutoffs: dict[str, dict[str, float]], stratum_col: str = "lang") -> DataFrame:
    """Counted documents with ``base_failed``, ``broken_rules`` and ``kept``."""
    broken = [
        F.when((_stratum(stratum_col) == name) & (rule_value(rule) > cutoff), F.lit(rule))
        for name, rules in cutoffs.items()
        for rule, cutoff in rules.items()
    ]
    rules = F.array_compact(F.array(*broken)) if broken else F.array().cast("array<string>")
    return counts.withColumns({"base_failed": failed_base_rules(), "broken_rules": rules}).withColumn(
        "kept", ~F.col("base_failed") & (F.size("broken_rules") == 0)
    )


def judge_quality(
    docs: DataFrame,
    labels: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    stratum_col: str = "lang",
    max_false_rejection: float = 0.05,
    error_probability: float = 0.05,
) -> tuple[DataFrame, dict[str, dict[str, float]]]:
    """One row per document with its counts and verdict, and the certified cut-offs.

    ``labels`` has ``id_col`` and ``quality`` (1 good, 0 bad, null unknown).  A null or
    empty text has no words and fails the base rules.  A null stratum is a stratum of
    its own.  Repeated rows are judged each on their own; further columns of either
    table are ignored.
    """
    texts = with_counts(docs.select(id_col, text_col, stratum_col), text_col).drop(text_col)
    counts = materialize(texts, "text-counts")
    good = labels.filter(F.col("quality") == 1)
    cutoffs = certified_cutoffs(counts, good, id_col, _stratum(stratum_col), max_false_rejection, error_probability)
    return with_verdict(counts, cutoffs, stratum_col), cutoffs


def good_documents(docs: DataFrame, labels: DataFrame, **options) -> DataFrame:
    """The rows of ``docs`` that are kept, with their columns (options as in :func:`judge_quality`).

    The cut-offs are fitted first; the texts are then counted again where they lie, which is
    cheaper than shuffling them to meet their verdicts.
    """
    _, cutoffs = judge_quality(docs, labels, **options)
    counted = with_counts(docs, options.get("text_col", "text"))
    return with_verdict(counted, cutoffs, options.get("stratum_col", "lang")).filter("kept").select(docs.columns)


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with its quality counts and whether it is kept for training."""
    judged, _ = judge_quality(corpus_table(spark, data_dir, "documents"), corpus_table(spark, data_dir, "labels"))
    return judged.select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "broken_rules"
    )
