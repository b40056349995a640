"""Training-set jobs: target orders, labelled and scoring candidates, scaled
frames and the line-level frames of the comparison models.

Each function takes ``(spark, data_dir)`` and returns a lazy DataFrame, except
the writers, which write first and return what they wrote, read back.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from basketwise.operators import candidates, drift, scaling
from basketwise.operators.candidates import MODEL_FEATURES
from basketwise.plans.context import BasketData
from basketwise.sources import sinks
from basketwise.sources.workspace import list_dirs, new_run_dir, shared_dir

# Revision under which the training job publishes and reads the feature table.
FEATURE_REVISION = "v1.0"


def feature_store(spark: SparkSession, data_dir: str) -> str:
    """Feature-store folder of one data set (kept across runs)."""
    tag = hashlib.sha1(data_dir.rstrip("/").encode()).hexdigest()[:10]
    name = data_dir.rstrip("/").rsplit("/", 1)[-1]
    return shared_dir(spark, f"feature_store/{name}-{tag}")


def train_candidates_labelled(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filled feature rows of train-target users, with order fields and the label."""
    d = BasketData(spark, data_dir)
    return candidates.train_candidates(d.features, d.orders, d.train).drop("order_id")


def test_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filled feature rows of test-target users with their target order's fields."""
    d = BasketData(spark, data_dir)
    return candidates.scoring_candidates(d.features, d.orders)


def target_orders_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write each customer's train or test target order as its own table; return it."""
    d = BasketData(spark, data_dir)
    path = sinks.write_parquet(candidates.target_orders(d.orders), new_run_dir(spark, "target_orders"))
    return spark.read.parquet(path)


def user_product_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the feature table, publish it at revision v1.0 and return the published rows."""
    d = BasketData(spark, data_dir)
    store = feature_store(spark, data_dir)
    sinks.publish_revision(d.uxp, store, FEATURE_REVISION)
    return sinks.load_revision(spark, store, FEATURE_REVISION)


def load_feature_revision(spark: SparkSession, data_dir: str, revision: str = FEATURE_REVISION) -> DataFrame:
    """Training-job entry: the feature table published at ``revision``, unchanged.

    Loading never replaces a revision, and one that was never published is an error.  Only
    a store in which nothing was ever published gets its first revision from the tables.
    """
    store = feature_store(spark, data_dir)
    if not list_dirs(spark, store):
        user_product_features(spark, data_dir)
    return sinks.load_revision(spark, store, revision)


def orders_gap_filled(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid orders with a null gap set to 0."""
    return candidates.orders_gap_filled(BasketData(spark, data_dir).orders)


def line_level_frames(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct prior and train lines with their order's fields, gap filled."""
    d = BasketData(spark, data_dir)
    return candidates.line_level_frames(d.prior, d.train, candidates.orders_gap_filled(d.orders))


def line_label_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines per (frame, reordered value), null being a value of its own."""
    return line_level_frames(spark, data_dir).groupBy("frame", "reordered").agg(
        F.count(F.lit(1)).alias("rows")
    )


def label_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Class balance of the labelled train candidates."""
    counts = train_candidates_labelled(spark, data_dir).groupBy("reordered").agg(
        F.count(F.lit(1)).alias("rows")
    )
    return counts.withColumn("share", F.col("rows") / F.sum("rows").over(Window.partitionBy()))


def standardized_train_set(spark: SparkSession, data_dir: str) -> DataFrame:
    """The thirteen features of the labelled train candidates standardised by the frame itself."""
    df = sinks.materialize(train_candidates_labelled(spark, data_dir), "train-set")  # read twice: limits, then rows
    return scaling.standardize(df, list(MODEL_FEATURES), keep=["user_id", "product_id", "reordered"])


def minmax_train_set(spark: SparkSession, data_dir: str) -> DataFrame:
    """The thirteen features of the labelled train candidates rescaled to [0, 1]."""
    df = sinks.materialize(train_candidates_labelled(spark, data_dir), "train-set")  # read twice: limits, then rows
    return scaling.minmax_scale(df, list(MODEL_FEATURES), keep=["user_id", "product_id", "reordered"])



def candidate_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per model feature: how its distribution differs between train and test candidates."""
    d = BasketData(spark, data_dir)
    train = candidates.train_candidates(d.features, d.orders, d.train)
    return drift.distribution_gaps(train, candidates.scoring_candidates(d.features, d.orders), list(MODEL_FEATURES))
