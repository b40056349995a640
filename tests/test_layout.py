"""Large tables are dealt into more parts, and what joins them leaves them where they are."""

from __future__ import annotations

import pytest

from basketwise.operators.features import UXP_COLUMNS
from basketwise.plans import candidate_jobs, ingest_jobs, profile_jobs
from basketwise.plans.context import BasketData
from basketwise.sources import layout


@pytest.fixture
def many_parts(spark, monkeypatch):
    """Every table counts as large, and nothing is small enough for Spark to send it around by itself."""
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    monkeypatch.setattr(layout, "ROWS_PER_PART", 1_000)
    yield
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)


def shuffled(df, column: str) -> int:
    """Exchanges of the plan whose rows have ``column``."""
    plan = df._jdf.queryExecution().executedPlan().toString().splitlines()
    return sum("Exchange" in line and any(column in below for below in plan[i + 1 : i + 3]) for i, line in enumerate(plan))


def test_parts_follow_the_rows(spark, sf001, many_parts):
    d = BasketData(spark, sf001)
    assert d.parts == -(-d.raw.prior_lines.count() // 1_000) > 8
    assert d.prior.rdd.getNumPartitions() == d.orders.rdd.getNumPartitions() == d.parts


def test_candidates_are_not_shuffled(spark, sf001, many_parts):
    candidates = candidate_jobs.train_candidates_labelled(spark, sf001)
    assert shuffled(candidates, "uxp_total_bought") == 0
    assert set(UXP_COLUMNS) < set(candidates.columns) and candidates.filter("reordered = 1").count() > 0


@pytest.mark.parametrize("job", [
    candidate_jobs.train_candidates_labelled, profile_jobs.order_sequence_check, ingest_jobs.repaired_order_lines,
])
def test_rows_do_not_depend_on_the_parts(spark, sf001, monkeypatch, job):
    few = job(spark, sf001)
    monkeypatch.setattr(layout, "ROWS_PER_PART", 1_000)
    many = job(spark, sf001)
    assert few.count() == many.count() and few.exceptAll(many).isEmpty()
