"""Exact quantiles against numpy's linear interpolation."""

from __future__ import annotations

import random

import numpy as np
import pytest

from basketwise.operators.quantiles import exact_quantiles


def test_matches_numpy(spark):
    rng = random.Random(3)
    rows = []
    for _ in range(3000):
        rows.append((rng.choice([None, rng.randint(0, 5)]), rng.random() * 100, rng.randint(-10**9, 10**9)))
    df = spark.createDataFrame(rows, "small int, wide double, ids long")
    qs = [0.0, 0.25, 0.5, 0.75, 0.9, 1.0]
    got = {(r.column_name, r.q): r.value for r in exact_quantiles(df, ["small", "wide", "ids"], qs, buckets=16).collect()}
    for i, name in enumerate(["small", "wide", "ids"]):
        values = np.array([r[i] for r in rows if r[i] is not None], dtype=float)
        for q in qs:
            assert got[(name, q)] == pytest.approx(np.quantile(values, q), rel=1e-12, abs=1e-9), (name, q)


def test_single_value_and_all_null(spark):
    df = spark.createDataFrame([(7, None)], "a int, b int")
    got = {(r.column_name, r.q): r.value for r in exact_quantiles(df, ["a", "b"], [0.25, 0.5]).collect()}
    assert got == {("a", 0.25): 7.0, ("a", 0.5): 7.0}
