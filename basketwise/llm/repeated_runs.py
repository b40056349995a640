"""Passages that repeat themselves over and over: runs of words with a short period.

The words of a batch of texts are rewritten level by level into an ever shorter string,
alternately joining blocks of one symbol and pairs of different symbols (recompression).
What is joined depends on the symbols alone, so equal passages are joined alike but for
their ends, and how far two positions agree takes a few steps per level.

A run of period q covers so many matches of words q apart that a grid of positions
meets it, at a distance that grows with q: n log n places are enough for all periods.
Each one where the words agree is extended exactly, forwards and backwards.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from basketwise.llm.word_hashes import mix, word_hashes

BATCH_WORDS = 250_000  # texts are rewritten together up to so many words; a longer text goes alone
GRID_POINTS = 2_000_000  # places looked at together

RUNS = "array<struct<start:bigint,length:bigint,period:bigint>>"


class Level(NamedTuple):
    """One string of symbols: where each one's parts begin below, and which symbol above holds it."""

    symbols: np.ndarray
    first: np.ndarray  # one entry more than symbols: the end of the level below
    above: np.ndarray
    blocks: bool  # whether the level above joins blocks of one symbol


def _joined(symbols: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """New symbols for the stretches that begin at ``starts``: pairs, or blocks of one symbol."""
    lengths = np.diff(starts, append=len(symbols))
    heads, tails = symbols[starts], symbols[starts + lengths - 1]
    new = mix(heads * np.uint64(3) + mix(tails ^ lengths.astype(np.uint64)))
    return np.where(lengths == 1, heads, new)


def grammar(symbols: np.ndarray) -> list[Level]:
    """All levels of ``symbols``, down to a single symbol."""
    levels, first = [], np.arange(len(symbols) + 1)
    while len(symbols) > 1:
        differ = np.flatnonzero(symbols[1:] != symbols[:-1]) + 1
        blocks = len(differ) + 1 < len(symbols)
        if blocks:
            starts = np.concatenate([[0], differ])
        else:  # the sides change from level to level, so every pair gets its turn
            left = mix(symbols + np.uint64(len(levels) + 1)) & np.uint64(1) == 0
            starts = np.flatnonzero(np.concatenate([[True], ~(left[:-1] & ~left[1:])]))
        above = np.zeros(len(symbols), dtype=np.int64)
        above[starts[1:]] = 1
        levels.append(Level(symbols, first, np.cumsum(above), blocks))
        symbols, first = _joined(symbols, starts), np.append(starts, len(symbols))
    return [*levels, Level(symbols, first, np.zeros(len(symbols), dtype=np.int64), False)]


def backwards(levels: list[Level]) -> list[Level]:
    """The same grammar, read from the end."""
    turned = []
    for k, level in enumerate(levels):
        size_above = len(levels[k + 1].symbols) if k + 1 < len(levels) else 1
        turned.append(Level(level.symbols[::-1], level.first[-1] - level.first[::-1], size_above - 1 - level.above[::-1], level.blocks))
    return turned


def common_lengths(levels: list[Level], a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """For each pair of positions, how many symbols from there on agree.

    Every position needs a symbol behind it that occurs nowhere else.
    """
    origin, ends = a, np.empty(len(a), dtype=np.int64)
    query, halted = np.arange(len(a)), []
    for k, level in enumerate(levels):  # upwards, while whole symbols agree
        stop: list[tuple] = []
        up: list[tuple] = []
        while len(query):
            same = level.symbols[a] == level.symbols[b]
            stop.append((query[~same], a[~same], b[~same]))
            query, a, b = query[same], a[same], b[same]
            if k + 1 == len(levels):
                a, b = a + 1, b + 1
                continue
            over, above_a, above_b = levels[k + 1].first, level.above[a], level.above[b]
            rise = (over[above_a] == a) & (over[above_b] == b)
            up.append((query[rise], above_a[rise], above_b[rise]))
            stay = ~rise
            query, a, b, above_a, above_b = query[stay], a[stay], b[stay], above_a[stay], above_b[stay]
            step = np.minimum(over[above_a + 1] - a, over[above_b + 1] - b) if level.blocks else 1
            a, b = a + step, b + step
        halted.append(_together(stop))
        query, a, b = _together(up)
    query = a = b = np.empty(0, dtype=np.int64)
    for k in range(len(levels) - 1, -1, -1):  # downwards, into the first symbols that differ
        level = levels[k]
        while len(query):
            same = level.symbols[a] == level.symbols[b]
            halted[k] = _together([halted[k], (query[~same], a[~same], b[~same])])
            query, a, b = query[same], a[same], b[same]
            step = 1
            if level.blocks:
                over = levels[k + 1].first
                step = np.minimum(over[level.above[a] + 1] - a, over[level.above[b] + 1] - b)
            a, b = a + step, b + step
        query, a, b = halted[k]
        if k:
            a, b = level.first[a], level.first[b]
    ends[query] = a
    return ends - origin


def _together(parts: list[tuple]) -> tuple:
    if not parts:
        return (np.empty(0, dtype=np.int64),) * 3
    return tuple(map(np.concatenate, zip(*parts)))


def _grid(sizes: np.ndarray, starts: np.ndarray, least: int, times: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """(position, period) of all places to look at, in portions."""
    periods = np.arange(1, sizes.max(initial=0) // times + 1)
    steps = np.maximum(least, times * periods) - periods
    order = np.argsort(-sizes)
    texts = np.searchsorted(-sizes[order], -np.maximum(least, times * periods), side="right")  # long enough for the period
    at = 0
    while at < len(periods) and texts[at]:
        places = np.cumsum(sizes.sum() // steps[at:] + texts[at:])  # no fewer than there are
        to = at + max(1, int(np.searchsorted(places, GRID_POINTS)))
        q = np.repeat(periods[at:to], texts[at:to])
        text = order[np.arange(len(q)) - np.repeat(np.cumsum(texts[at:to]) - texts[at:to], texts[at:to])]
        step = steps[q - 1]
        counts = (sizes[text] - q - 1) // step + 1
        number = np.arange(counts.sum()) - np.repeat(np.cumsum(counts) - counts, counts)
        yield np.repeat(starts[text], counts) + number * np.repeat(step, counts), np.repeat(q, counts)
        at = to


def runs_of(texts: list[np.ndarray], least: int, times: int) -> tuple[np.ndarray, ...]:
    """(text, start, length, period) of every run in texts given as word hashes, in order."""
    sizes = np.array([len(t) for t in texts], dtype=np.int64)
    starts = np.cumsum(sizes + 1) - sizes
    marks = mix(np.arange(len(texts) + 1, dtype=np.uint64) + np.uint64(1 << 40))
    line = np.concatenate([marks[:1], *(x for t, m in zip(texts, marks[1:]) for x in (t, [m]))])
    forward = back = None
    found = []
    for at, q in _grid(sizes, starts, least, times):
        same = line[at] == line[at + q]
        at, q = at[same], q[same]
        if not len(at):
            continue
        if forward is None:
            forward = grammar(line)
            back = backwards(forward)
        ends = at + common_lengths(forward, at, at + q)
        begins = at - common_lengths(back, len(line) - at, len(line) - at - q)
        length = ends - begins + q
        long = length >= np.maximum(least, times * q)
        found.append(np.unique(np.stack([begins[long], length[long], q[long]], axis=1), axis=0))
    if not found:
        return (np.empty(0, dtype=np.int64),) * 4
    runs = np.unique(np.concatenate(found), axis=0)
    # one stretch also has the multiples of its period: the smallest one counts
    first = np.ones(len(runs), dtype=bool)
    first[1:] = (runs[1:, :2] != runs[:-1, :2]).any(axis=1)
    begin, length, period = runs[first].T
    text = np.searchsorted(starts, begin, side="right") - 1
    order = np.lexsort((period, begin))
    return text[order], (begin - starts[text])[order], length[order], period[order]


def _batches(words: list[list[bytes]]) -> Iterator[tuple[int, int]]:
    begin = held = 0
    for i, w in enumerate(words):
        if held and held + len(w) > BATCH_WORDS:
            yield begin, i
            begin, held = i, 0
        held += len(w)
    if begin < len(words):
        yield begin, len(words)


def collapse_runs(
    docs: DataFrame, text_col: str = "text", runs_out: str = "runs", collapsed_out: str = "collapsed",
    least_words: int = 24, least_periods: int = 3,
) -> DataFrame:
    """``docs`` with all runs of each text and the text with every run cut to its first period.

    A run is a stretch of words in which words ``period`` apart are equal, with the smallest
    such period, at least ``least_words`` and ``least_periods`` periods long, that no
    neighbouring word extends.  ``runs_out`` lists start (a word's number, from 0), length and
    period, by start and period; runs may overlap.  ``collapsed_out`` joins the remaining words
    by single blanks.  Null texts and texts without words have no runs and collapse to an
    empty text.
    """

    @F.pandas_udf("starts array<bigint>, lengths array<bigint>, periods array<bigint>, collapsed string")
    def collapse(texts: pd.Series) -> pd.DataFrame:
        words = [t.encode("utf-8", "replace").split() if t else [] for t in texts]
        rows: list[tuple] = []
        for begin, end in _batches(words):
            part = words[begin:end]
            text, start, length, period = runs_of([word_hashes(w) for w in part], least_words, least_periods)
            bounds = np.searchsorted(text, np.arange(len(part) + 1))
            for i, w in enumerate(part):
                own = slice(bounds[i], bounds[i + 1])
                if bounds[i] < bounds[i + 1]:
                    drops = np.zeros(len(w) + 1, dtype=np.int64)
                    np.add.at(drops, start[own] + period[own], 1)
                    np.add.at(drops, start[own] + length[own], -1)
                    w = [w[k] for k in np.flatnonzero(np.cumsum(drops[:-1]) == 0)]
                rows.append((start[own], length[own], period[own], b" ".join(w).decode("utf-8")))
        return pd.DataFrame(rows, columns=["starts", "lengths", "periods", "collapsed"], dtype=object)

    found = docs.withColumn("__found", collapse(F.col(text_col)))
    zipped = F.arrays_zip("__found.starts", "__found.lengths", "__found.periods").cast(RUNS)
    return found.withColumns({runs_out: zipped, collapsed_out: F.col("__found.collapsed")}).drop("__found")


def strongest_run(runs: Column) -> Column:
    """The run with most periods, compared exactly; of equal ones the first."""
    return F.aggregate(
        F.slice(runs, 2, 1 << 30), F.get(runs, 0),
        lambda best, r: F.when(r["length"] * best["period"] > best["length"] * r["period"], r).otherwise(best),
    )


def run_digests(docs: DataFrame) -> DataFrame:
    """Per document of ``docs`` (doc_id, text): its number of runs, the strongest one, and digests."""
    found = collapse_runs(docs.select("doc_id", "text")).withColumn("best", strongest_run(F.col("runs")))
    lines = F.transform("runs", lambda r: F.concat(F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n")))
    return found.select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"), "best.start", "best.length", "best.period",
        F.expr("1000 * best.length div best.period").alias("exponent_milli"),
        F.sha2(F.array_join(lines, ""), 256).alias("runs_sha256"), F.sha2("collapsed", 256).alias("collapsed_sha256"),
    )
