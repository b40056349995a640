"""Candidate rows for the target orders, labels, and line-level frames.

A candidate is a (user, product) pair of the feature table; it is paired
with the user's target order (train or test).  Products of a target order
that the user never bought before are not candidates, so recall is bounded
by repeat purchases.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketwise.functions.text import is_known_eval_set
from basketwise.operators.features import UXP_COLUMNS

ORDER_FEATURES = ("order_number", "order_dow", "order_hour_of_day", "days_since_prior_order")

# The thirteen model features: nine user-product features and four of the target order.
MODEL_FEATURES = (*UXP_COLUMNS[2:], *ORDER_FEATURES)

# The eight line-level features of the comparison models.
LINE_FEATURES = (
    "order_id",
    "product_id",
    "add_to_cart_order",
    "user_id",
    "order_number",
    "order_dow",
    "order_hour_of_day",
    "days_since_prior_order",
)


def target_orders(orders: DataFrame) -> DataFrame:
    """Orders whose normalised eval_set is train or test."""
    return orders.filter(F.col("eval_set").isin("train", "test"))


def attach_target(features: DataFrame, orders: DataFrame, eval_set: str) -> DataFrame:
    """Feature rows of users with a target order of ``eval_set``, with that order's fields.

    The feature table is clustered by user_id, so only the (smaller) order
    side moves for this join.  Further columns of ``orders`` come along.
    """
    own = [c for c in orders.columns if c not in ("user_id", "order_id", "eval_set", *ORDER_FEATURES)]
    targets = orders.filter(F.col("eval_set") == eval_set).select("user_id", "order_id", *ORDER_FEATURES, *own)
    return features.join(targets, "user_id")


def train_candidates(features: DataFrame, orders: DataFrame, train_lines: DataFrame) -> DataFrame:
    """Train candidates labelled with the reordered flag of the target order's line.

    ``train_lines`` are distinct lines; a candidate without a line, or whose
    line has a null flag, gets 0.  The flags of an order travel with it, so the
    candidates are not shuffled to meet the lines.
    """
    flagged = train_lines.filter(F.col("reordered") != 0).groupBy("order_id").agg(
        F.map_from_entries(F.collect_list(F.struct("product_id", F.col("reordered").cast("int")))).alias("_flags")
    )
    targets = orders.filter(F.col("eval_set") == "train").join(flagged, "order_id", "left")
    return attach_target(features, targets, "train").select(
        *UXP_COLUMNS,
        *ORDER_FEATURES,
        F.coalesce(F.try_element_at("_flags", F.col("product_id")), F.lit(0)).alias("reordered"),
        "order_id",
    )


def scoring_candidates(features: DataFrame, orders: DataFrame) -> DataFrame:
    """Candidates of the test target orders, the rows to score."""
    return attach_target(features, orders, "test").select("order_id", *UXP_COLUMNS, *ORDER_FEATURES)


def orders_gap_filled(orders: DataFrame) -> DataFrame:
    """Valid orders (known eval_set) with a null gap set to 0."""
    return orders.filter(is_known_eval_set("eval_set")).withColumn(
        "days_since_prior_order", F.coalesce("days_since_prior_order", F.lit(0.0)).cast("float")
    )


def line_level_frames(prior: DataFrame, train: DataFrame, gap_filled_orders: DataFrame) -> DataFrame:
    """Each distinct prior and train line with its order's fields (left join)."""
    o = gap_filled_orders.select("order_id", "user_id", *ORDER_FEATURES)
    lines = prior.withColumn("frame", F.lit("prior")).unionByName(
        train.withColumn("frame", F.lit("train"))
    )
    return lines.join(o, "order_id", "left").select(
        "frame",
        "order_id",
        "product_id",
        "add_to_cart_order",
        "reordered",
        "user_id",
        *ORDER_FEATURES,
    )
