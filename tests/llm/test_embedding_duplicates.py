"""Near-duplicate vectors on small made-up tables, against the cosines of all pairs."""

from __future__ import annotations

import numpy as np
import pytest

from basketwise.llm.embedding_duplicates import near_vectors

COLUMNS = "vec_id long, embedding array<float>, label int, id long, space string"


def links_by_brute_force(vectors, labels, limit=0.93):
    unit = vectors.astype(np.float64) / np.linalg.norm(vectors.astype(np.float64), axis=1)[:, None]
    near = (unit @ unit.T >= limit) & (labels[:, None] == labels)
    np.fill_diagonal(near, False)
    root = np.arange(len(vectors))
    for _ in range(50):
        root = np.minimum(root, np.where(near, root, len(root)).min(axis=1))
    return near, root


def made_up_vectors(rng, width=64):
    """Strangers, groups of copies with more or less noise, one of them large, and exact copies."""
    vectors = [rng.normal(size=(1500, width))]
    for _ in range(150):
        vectors.append(rng.normal(size=width) + rng.normal(size=(rng.integers(2, 5), width)) * rng.uniform(0.05, 0.3))
    vectors.append(rng.normal(size=width) + rng.normal(size=(500, width)) * 0.15)
    vectors.append(np.repeat(rng.normal(size=(3, width)), 60, axis=0))
    return rng.permutation(np.concatenate(vectors)).astype(np.float32)


def test_links_equal_brute_force(spark):
    rng = np.random.default_rng(4)
    vectors = made_up_vectors(rng)
    labels = rng.integers(0, 2, len(vectors))
    rows = [(i, v.tolist(), int(x), 0, "x") for i, (v, x) in enumerate(zip(vectors, labels))]
    near, root = links_by_brute_force(vectors, labels)
    found = near_vectors(spark.createDataFrame(rows, COLUMNS)).orderBy("vec_id").collect()
    counts = np.array([r.n_links for r in found])
    assert len(found) == len(rows) and (counts <= near.sum(axis=1)).all()
    assert counts.sum() >= 0.995 * near.sum()
    assert np.mean([r.component_id == k for r, k in zip(found, root)]) > 0.99


def test_odd_vectors(spark):
    one, other = [1.0, 0.0, 0.0], [0.0, 2.0, 0.0]
    bad = [None, [], [0.0, 0.0, 0.0], [None, 1.0, 0.0], [float("nan"), 1.0, 0.0], [float("inf"), 1.0, 0.0], [1.0, 0.0]]
    rows = [(i, v, 1, 0, "x") for i, v in enumerate(bad + bad[:-1])]
    rows += [(20, one, None, 0, "x"), (21, one, None, 0, "x"), (22, one, 1, 0, "x"), (23, [5.0, 0.0, 0.0], 1, 0, "x")]
    rows += [(24, one, 2, 0, "x"), (25, other, 1, 0, "x"), (25, other, 1, 0, "x"), (None, other, 1, 0, "x")]
    found = {(r.vec_id, r.n_links, r.component_id) for r in near_vectors(spark.createDataFrame(rows, COLUMNS)).collect()}
    alone = [i for i, *_ in rows if i is not None and i not in (22, 23, 25)]
    assert found == {(i, 0, i) for i in alone} | {(22, 1, 22), (23, 1, 22), (25, 2, 25), (None, 2, 25)}


@pytest.mark.parametrize("rows", [[], [(1, None, None, 0, "x")]])
def test_no_usable_vectors(spark, rows):
    assert near_vectors(spark.createDataFrame(rows, COLUMNS)).count() == len(rows)
