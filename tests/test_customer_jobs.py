"""Segments, calibrated baskets and repaired lines keep what they promise."""

from __future__ import annotations

from dataclasses import replace

import numpy as np
import pytest
from pyspark.sql import functions as F
from basketwise.operators import calibration, drift, profile, segments
from basketwise.plans import decision_jobs, ingest_jobs
from basketwise.plans.context import BasketData
from basketwise.sources.workspace import new_run_dir


@pytest.mark.parametrize("different, expected", [(0, 0), (3, 3), (12, 4)])
def test_number_of_segments(spark, different, expected):
    rows = [(10 * i + copy, [i * segments.UNIT, i * i]) for i in range(different) for copy in range(3)]
    placed, means = segments.segmented(spark.createDataFrame(rows, "user_id long, profile array<long>"), k=4, seed=1)
    found = placed.groupBy((F.col("user_id") / 10).cast("int")).agg(F.count_distinct("segment").alias("n")).collect()
    assert all(r.n == 1 for r in found)  # equal profiles share a segment
    assert placed.select("segment").distinct().count() == means.count() == expected


def test_chances_are_the_best_rising_function(spark, sf001):
    d = decision_jobs.candidate_scores_fixed(spark, sf001).filter("eval_set = 'train'")
    truth = decision_jobs.train_truth(BasketData(spark, sf001))
    rows = d.join(truth, "order_id").select(
        F.round("p", 12).alias("p"), F.array_contains("truth", F.col("product_id")).cast("int").alias("label")
    )
    corners = calibration.learnt_chances(rows)
    got = rows.withColumn("q", calibration.chance_of("p", corners)).toPandas()
    assert got.q.sum() == pytest.approx(got.label.sum())
    points = got.groupby("p").label.agg(["sum", "count"])
    hits, n = (np.concatenate([[0], points[c].cumsum()]) for c in ("sum", "count"))
    with np.errstate(invalid="ignore", divide="ignore"):
        mean = (hits[None, 1:] - hits[:-1, None]) / (n[None, 1:] - n[:-1, None])  # [a, b]: scores a to b
    for i, q in enumerate(got.groupby("p").q.first()):
        if i % 7 == 0:  # the largest over all starts of the smallest mean over all ends
            assert q == pytest.approx(mean[: i + 1, i:].min(axis=1).max(), abs=1e-9)
    between = spark.createDataFrame([(-1.0,), (2.0,)], "p double")
    ends = between.select(calibration.chance_of("p", corners)).toPandas().iloc[:, 0]
    assert ends.tolist() == [got.q.min(), got.q.max()]


def test_scores_without_labels_stay_as_they_are(spark):
    corners = calibration.learnt_chances(spark.createDataFrame([], "p double, label int"))
    assert spark.createDataFrame([(0.3,)], "p double").select(calibration.chance_of("p", corners)).first()[0] == 0.3


def test_repaired_lines_need_no_repair(spark, sf001):
    d = BasketData(spark, sf001)
    out = new_run_dir(spark, "repair-test")
    assert ingest_jobs.repair_lines(d, out).filter("corrected").count() > 0
    tables = {name: spark.read.parquet(f"{out}/{name}.parquet") for name in ("prior_lines", "train_lines")}
    repaired = BasketData(spark, sf001, raw=replace(d.raw, **tables))
    assert repaired.raw.prior_lines.schema == d.raw.prior_lines.schema
    assert ingest_jobs.repair_lines(repaired, new_run_dir(spark, "repair-test")).filter("corrected").count() == 0
    lines = repaired.prior.withColumn("line_table", F.lit("prior_lines")).unionByName(
        repaired.train.withColumn("line_table", F.lit("train_lines"))
    )
    assert profile.reordered_flag_check(lines.join(d.orders.select("order_id", "user_id", "order_number"), "order_id")).isEmpty()


def test_drift_does_not_depend_on_units_and_covers_empty_frames(spark):
    rows = spark.range(1000).select(F.col("id").cast("double").alias("x"), F.lit(None).cast("int").alias("y"))
    shifted = rows.filter("x >= 250")
    gap = {r.feature: r for r in drift.distribution_gaps(rows, shifted, ["x", "y"]).collect()}
    assert gap["x"].max_gap == pytest.approx(0.25) and gap["y"].max_gap is None and gap["y"].train_rows == 0
    scaled = drift.distribution_gaps(rows.withColumn("x", F.col("x") * 60), shifted.withColumn("x", F.col("x") * 60), ["x"])
    assert scaled.first().max_gap == gap["x"].max_gap
    assert drift.distribution_gaps(rows, rows, ["x"]).first().max_gap == 0
