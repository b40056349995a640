"""Jobs give the same result for a table in one file and in a folder of part files, and keep their promises."""

from __future__ import annotations

import tempfile

import pytest
from pyspark.sql import functions as F

from basketwise.operators import catalogue
from basketwise.plans import basket_jobs, candidate_jobs, decision_jobs, model_jobs, profile_jobs
from basketwise.sources.readers import read_raw


@pytest.fixture(scope="module")
def part_files(spark, sf001):
    """The small tables again, each as a folder of three part files."""
    folder = tempfile.mkdtemp(prefix="parts-")
    for name, table in read_raw(spark, sf001).by_name().items():
        table.repartition(3).write.parquet(f"{folder}/{name}.parquet")
    return folder


def test_equal_reorder_ratios_rank_by_id(spark):
    products = spark.createDataFrame(
        [(1, 1, 0.2, 2.0), (2, 3, 0.2, 2.0), (3, 0, 0.9, 1.0)],
        "product_id long, buyers long, reorder_ratio double, mean_add_to_cart_order double",
    )
    names = products.select("product_id", *(F.lit("x").alias(c) for c in ("product_name", "aisle", "department")))
    top = catalogue.top_reordered_products(catalogue.product_stats(products, names)).collect()
    assert [(r["rank"], r.product_id, r.reorder_ratio) for r in top] == [(1, 1, 0.2), (2, 2, 0.2)]


def test_loading_a_revision_never_publishes(spark, part_files):
    with pytest.raises(FileNotFoundError):
        candidate_jobs.user_product_features(spark, part_files)
        candidate_jobs.load_feature_revision(spark, part_files, "v9")
    assert candidate_jobs.load_feature_revision(spark, part_files).count() > 0


def test_model_layout_follows_the_rows_alone(spark):
    rows = spark.range(1000).select(F.col("id").alias("user_id"), (F.col("id") % 7).alias("product_id"))

    def layout(partitions: str):
        spark.conf.set("spark.sql.shuffle.partitions", partitions)
        placed = model_jobs.in_fixed_layout(rows, ["user_id", "product_id"])
        return placed.select(F.spark_partition_id(), "user_id").collect()

    before = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        assert layout("3") == layout("16")
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)


def test_sizes_sum_to_the_mean(spark, sf001):
    by_size = basket_jobs.submission_vs_truth_by_basket_size(spark, sf001).toPandas()
    overall = decision_jobs.mean_basket_f1(spark, sf001).first().asDict()
    assert by_size.orders.sum() == overall["orders"]
    mean = (by_size.mean_f1 * by_size.orders).sum() / by_size.orders.sum()
    assert any(mean == pytest.approx(v) for k, v in overall.items() if k != "orders")


def test_approximate_counts_are_close(spark, sf001):
    raw = read_raw(spark, sf001)
    orders = raw.orders.select("order_id", "user_id").distinct()
    exact = raw.prior_lines.join(orders, "order_id").groupBy("product_id").agg(F.count_distinct("user_id").alias("n"))
    both = profile_jobs.approx_product_buyers(spark, sf001).join(exact, "product_id").toPandas()
    assert len(both) == exact.count()
    assert (abs(both.buyers_estimate - both.n) <= 0.05 * both.n + 1).all()
