"""Hand-sized history with known features (every value worked out by hand).

The rows are made up for the test: three customers, fifteen orders, and an
order id (999) that no order row carries.
"""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from basketwise.operators import candidates, features
from basketwise.sources import schemas
from basketwise.sources.clean import clean_orders, dedupe_lines

PRIOR = {
    101: [(1, 0), (2, 0), (6, 0)], 102: [(1, 1)], 103: [(2, 1), (3, 0)], 104: [(1, 1), (4, 0)],
    105: [(1, 1)], 106: [(3, 1), (1, 1)], 201: [(1, 0), (5, 0)], 202: [(5, 1)], 203: [(5, 1), (2, 0)],
    301: [(4, 0)], 302: [(2, 0), (4, 1)], 303: [(4, 1)], 999: [(5, 1)],
}
TRAIN = {107: [(1, 1), (5, 0)], 304: [(5, 0)]}

# user, product: total, one_shot, last5, ratio, total_orders, first, reorder, cart, size_avg
EXPECTED = {
    (1, 1): (5, 0.5, 3, 0.6, 7, 1, 0.666667, 1.166667, 1.571429),
    (1, 2): (2, 0.666667, 1, 0.2, 7, 1, 0.25, 1.5, 1.571429),
    (1, 3): (2, None, 2, 0.4, 7, 3, 0.5, 1.5, 1.571429),
    (1, 4): (1, 0.5, 1, 0.2, 7, 4, 0.5, 1.5, 1.571429),
    (1, 6): (1, 1.0, None, None, 7, 1, 0.0, 3.0, 1.571429),
    (2, 1): (1, 0.5, 1, 0.2, 4, 1, 0.666667, 1.166667, 1.25),
    (2, 2): (1, 0.666667, 1, 0.2, 4, 3, 0.25, 1.5, 1.25),
    (2, 5): (3, None, 3, 0.6, 4, 1, 0.75, 1.25, 1.25),
    (3, 2): (1, 0.666667, 1, 0.2, 4, 2, 0.25, 1.5, 1.0),
    (3, 4): (3, 0.5, 3, 0.6, 4, 1, 0.5, 1.5, 1.0),
}


def _orders():
    rows = []
    for user, n, target, first_id in ((1, 7, "train", 101), (2, 4, "test", 201), (3, 4, "train", 301)):
        for i in range(n):
            label = target if i == n - 1 else "prior"
            rows.append((first_id + i, user, label, i + 1, 0, 10, None if i == 0 else 3.0))
    return rows


def _lines(spec, readd=False):
    rows = [(o, p, i + 1, r) for o, items in spec.items() for i, (p, r) in enumerate(items)]
    if readd:
        # a repeated row and a re-add further down the cart, which must count once
        rows.append(rows[0])
        rows.append((rows[0][0], rows[0][1], 9, 1))
    return rows


@pytest.fixture(scope="module")
def golden(spark):
    # a padded, upper-case eval_set and a repeated order row, as the raw feed carries them
    orders = _orders() + [(101, 1, "prior", 1, 0, 10, None)]
    orders[6] = (107, 1, " TRAIN\t", 7, 0, 10, 3.0)
    o = clean_orders(spark.createDataFrame(orders, schemas.ORDERS))
    raw_prior = spark.createDataFrame(_lines(PRIOR, readd=True), schemas.ORDER_LINES)
    prior = dedupe_lines(raw_prior)
    train = dedupe_lines(spark.createDataFrame(_lines(TRAIN), schemas.ORDER_LINES))
    return o, prior, train, raw_prior


def test_feature_table(golden):
    o, prior, _, raw = golden
    got = {(r.user_id, r.product_id): r for r in features.build_uxp(features.pair_table(o, prior)).collect()}
    assert set(got) == set(EXPECTED)
    names = features.UXP_COLUMNS[2:]
    for key, want in EXPECTED.items():
        for name, w in zip(names, want):
            v = got[key][name]
            if w is None:
                assert v is None, (key, name)
            else:
                assert v == pytest.approx(w, abs=1e-6), (key, name)


def test_parts_agree_with_fused_table(golden):
    o, prior, _, _ = golden
    fused = {(r.user_id, r.product_id): r for r in features.build_uxp(features.pair_table(o, prior)).collect()}
    counts = features.pair_purchase_counts(o, prior).collect()
    assert {(r.user_id, r.product_id): r.uxp_total_bought for r in counts} == {
        k: v.uxp_total_bought for k, v in fused.items()
    }
    recent = {(r.user_id, r.product_id): r.times_last5 for r in features.recent_purchase_counts(o, prior).collect()}
    assert recent == {k: v.times_last5 for k, v in fused.items() if v.times_last5 is not None}
    sizes = {r.user_id: r.order_size_avg for r in features.user_basket_size(features.order_sizes(o, prior)).collect()}
    assert sizes[1] == pytest.approx(11 / 7)


def test_labels(golden):
    o, prior, train, _ = golden
    feats = features.fill_features(features.build_uxp(features.pair_table(o, prior)))
    rows = candidates.train_candidates(feats, o, train).select("user_id", "product_id", "reordered").collect()
    labels = {(r.user_id, r.product_id): r.reordered for r in rows}
    assert labels == {(1, 1): 1, (1, 2): 0, (1, 3): 0, (1, 4): 0, (1, 6): 0, (3, 2): 0, (3, 4): 0}


def test_outer_join_keeps_orders_without_lines(golden):
    o, prior, _, _ = golden
    joined = o.join(prior, "order_id", "full")
    no_lines = joined.filter(F.col("product_id").isNull()).select("order_id").collect()
    assert sorted(r.order_id for r in no_lines) == [107, 204, 304]
    assert joined.filter(F.col("order_id") == 999).count() == 1
