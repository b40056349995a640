"""Jobs leave out work that their result does not need, and do the rest once."""

from __future__ import annotations

import pytest

from basketwise.operators import features
from basketwise.plans import candidate_jobs, catalogue_jobs, model_jobs
from basketwise.plans.context import BasketData


def test_product_statistics_need_no_customer_pairs(spark, sf001, monkeypatch):
    d = BasketData(spark, sf001)
    want = {r.product_id: r for r in features.product_values(d.pair_table).filter("buyers > 0").collect()}
    monkeypatch.setattr(features, "pair_table", None)
    rows = catalogue_jobs.product_stats(spark, sf001).collect()
    assert rows
    for r in rows:
        assert (r.reorder_ratio, r.mean_add_to_cart_order) == want[r.product_id][3:5]


def test_searches_hold_only_the_frames_they_read(spark, sf001):
    with model_jobs.line_level_data(spark, sf001) as data:
        assert data.fit_raw.count() > 0
        assert len(data.held) == 1 and data.fit_raw.storageLevel.useMemory
    assert not data.fit_raw.storageLevel.useMemory


@pytest.mark.parametrize("job", [candidate_jobs.standardized_train_set, candidate_jobs.minmax_train_set])
def test_scaled_sets_join_their_rows_once(spark, sf001, job):
    plan = job(spark, sf001)._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("Join") == 1  # the one with the limits
