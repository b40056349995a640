"""Repeated runs on small made-up texts, against a search of all stretches."""

from __future__ import annotations

import random

import numpy as np

from basketwise.llm.repeated_runs import collapse_runs, common_lengths, grammar, run_digests
from basketwise.llm.word_hashes import mix


def runs_by_search(words, least=24, times=3):
    """Every run, by walking along the matches of each period."""
    found = {}
    for q in range(1, len(words) // times + 1):
        i = 0
        while i + q < len(words):
            begin = i
            while i + q < len(words) and words[i] == words[i + q]:
                i += 1
            if i - begin + q >= max(least, times * q):
                found.setdefault((begin, i - begin + q), q)
            i += 1
    return sorted((b, n, q) for (b, n), q in found.items())


def made_up_text(rng):
    words = rng.choices("abcdefgh"[: rng.randint(1, 8)], k=rng.randint(0, 60))
    for _ in range(rng.randint(0, 3)):
        piece = rng.choices("abcd", k=rng.randint(1, 12))
        words += piece * rng.randint(1, 12) + piece[: rng.randint(0, len(piece))]
    return words


def test_runs_equal_a_full_search(spark):
    rng = random.Random(1)
    texts = [made_up_text(rng) for _ in range(600)]
    odd = [None, "", " \n\t", "x", "spam " * 5000, "\x0bone two\r" * 30, "漢 字 " * 12]
    rows = [(i, t, "own") for i, t in enumerate([" ".join(t) for t in texts] + odd)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, start string")
    found = collapse_runs(docs).collect()
    assert len(found) == len(rows) and any(len(r.runs) > 1 for r in found) and found[0].start == "own"
    for r in found:
        words = r.text.encode().split() if r.text else []
        if len(words) > 1000:
            assert [tuple(x) for x in r.runs] == [(0, 5000, 1)] and r.collapsed == "spam"
            continue
        expected = runs_by_search(words)
        assert [tuple(x) for x in r.runs] == expected
        dropped = {i for b, n, q in expected for i in range(b + q, b + n)}
        assert r.collapsed == b" ".join(w for i, w in enumerate(words) if i not in dropped).decode()


def test_common_lengths():
    rng = np.random.default_rng(2)
    line = mix(rng.integers(0, 2, 400).astype(np.uint64))
    line[100:300] = np.tile(line[100:110], 20)
    line[-1] = 7
    a, b = np.triu_indices(400, 1)
    text = line.tolist()
    expected = []
    for i, j in zip(a, b):
        n = 0
        while j + n < 400 and text[i + n] == text[j + n]:
            n += 1
        expected.append(n)
    assert common_lengths(grammar(line), a, b).tolist() == expected


def test_strongest_run_and_empty_tables(spark):
    one, other = "a b c d e f g h " * 4, "p q r s t u " * 5
    docs = spark.createDataFrame([(1, one + other), (2, None)], "doc_id long, text string")
    best, none = run_digests(docs).orderBy("doc_id").collect()
    assert (best.n_runs, best.start, best.length, best.period, best.exponent_milli) == (2, 32, 30, 6, 5000)
    assert none.n_runs == 0 and none.start is None and none.runs_sha256 == none.collapsed_sha256
    assert run_digests(docs.filter("doc_id > 5")).count() == 0
