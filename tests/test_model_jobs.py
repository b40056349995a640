"""The model jobs on the smallest tables: the promises that hold whatever the learner finds."""

from __future__ import annotations

from dataclasses import replace

import pytest
from pyspark.sql import functions as F
from basketwise.operators.candidates import LINE_FEATURES, MODEL_FEATURES
from basketwise.plans import candidate_jobs, catalogue_jobs, decision_jobs, model_jobs, profile_jobs


@pytest.fixture(scope="module")
def scores(spark, sf001):
    return {(r.user_id, r.product_id): r.p for r in model_jobs.reorder_model_scores(spark, sf001).collect()}


def test_equal_scores_from_two_runs(spark, sf001, scores):
    again = model_jobs.reorder_model_scores(spark, sf001)
    assert again.columns == ["order_id", "user_id", "product_id", "p"]
    assert {(r.user_id, r.product_id): r.p for r in again.collect()} == scores
    assert len(scores) == candidate_jobs.test_candidates(spark, sf001).count() and all(0 <= p <= 1 for p in scores.values())


def test_jobs_of_the_saved_model(spark, sf001, scores):
    auc = model_jobs.reorder_model_auc(spark, sf001).first()
    assert auc.auc > 0.6 and auc.rows == candidate_jobs.train_candidates_labelled(spark, sf001).count()
    splits = model_jobs.split_importance(spark, sf001).orderBy("rank").collect()
    assert [r.rank for r in splits] == list(range(1, 14)) and {r.feature for r in splits} == set(MODEL_FEATURES)
    assert splits == sorted(splits, key=lambda r: (-r.splits, r.feature)) and sum(r.gain for r in splits) == pytest.approx(1)
    baskets = {r.order_id: r.products for r in model_jobs.predicted_submission(spark, sf001).collect()}
    assert set(baskets) == {r.order_id for r in decision_jobs.fixed_scorer_submission(spark, sf001).collect()}


def test_ranked_features_and_compared_families(spark, sf001):
    coefficients = model_jobs.logistic_coefficients(spark, sf001).orderBy("rank").collect()
    assert {r.feature for r in coefficients} == set(LINE_FEATURES)
    assert coefficients == sorted(coefficients, key=lambda r: (-r.coefficient, r.feature))
    for family, rows in model_jobs.impurity_importance(spark, sf001).toPandas().groupby("model_family"):
        assert family in ("decision_tree", "random_forest") and rows["importance"].sum() == pytest.approx(1)
        assert rows.sort_values("rank")["importance"].is_monotonic_decreasing
    compared = {r.model_family: r for r in model_jobs.line_level_model_comparison(spark, sf001).collect()}
    tree = model_jobs.search_decision_tree(spark, sf001).filter("is_best").first()
    assert len(compared) == 5 and compared["decision_tree"].f1 == tree.f1
    assert compared["boosted_b"].best_setting.startswith("num_trees=")


def test_approximate_counts_and_quantiles(spark, sf001):
    exact = {}
    for table, rows in (("basket_orders", spark.read.parquet(f"{sf001}/basket_orders.parquet")),
                        ("prior_lines", spark.read.parquet(f"{sf001}/prior_lines.parquet"))):
        counts = rows.agg(*(F.count_distinct(c).alias(c) for c in rows.columns)).first().asDict()
        exact |= {(table, c): n for c, n in counts.items()}
    found = profile_jobs.approx_distinct_counts(spark, sf001).collect()
    assert len(found) >= 7
    for r in found:
        _, column, estimate = r[0], r[1], r[2]
        assert any(abs(estimate - n) <= 0.05 * n + 1 for (_, c), n in exact.items() if c == column)
    assert profile_jobs.approx_line_quantiles(spark, sf001).count() > 0


def test_samples_come_from_their_department(spark, sf001):
    sample = catalogue_jobs.sample_department_products(spark, sf001).collect()
    members = {r.product_id for r in catalogue_jobs.department_members(spark, sf001).collect()}
    assert sample == catalogue_jobs.sample_department_products(spark, sf001).collect()
    assert {r.product_id for r in sample} <= members
