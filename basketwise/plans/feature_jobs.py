"""Feature jobs: the user-by-product table and each of its parts.

Each function takes ``(spark, data_dir)`` -- the folder holding the raw
tables -- and returns a lazy DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from basketwise.operators import features
from basketwise.plans.context import BasketData


def lines_with_orders_outer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Full outer join of all orders with prior lines.

    Every line appears with its order's fields (nulls for unknown orders) and
    every order without a prior line -- train and test targets included --
    appears once with null product fields.  Both sides are clustered by
    order_id, so the join is a co-partitioned sort-merge join.
    """
    return _outer_lines(BasketData(spark, data_dir))


def stored_lines_with_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """The same join on orders and lines stored in buckets of order_id: it shuffles neither side."""
    buckets = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return _outer_lines(BasketData(spark, data_dir).stored_by_order(buckets))


def _outer_lines(d: BasketData) -> DataFrame:
    return d.orders.join(d.prior, "order_id", "full").select(
        "order_id",
        "user_id",
        "eval_set",
        "order_number",
        "order_dow",
        "order_hour_of_day",
        "days_since_prior_order",
        "product_id",
        "add_to_cart_order",
        "reordered",
    )


def order_number_back(spark: SparkSession, data_dir: str) -> DataFrame:
    """Orders numbered backwards from each user's latest order (the target is 1)."""
    return features.order_number_back(BasketData(spark, data_dir).orders)


def pair_purchase_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per (user, product): prior orders of the user holding the product."""
    d = BasketData(spark, data_dir)
    return features.pair_purchase_counts(d.orders, d.prior)


def product_one_shot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per product: buyers, one-time buyers and the one-time share."""
    d = BasketData(spark, data_dir)
    return features.product_one_shot(features.pair_purchase_counts(d.orders, d.prior))


def recent_purchase_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per (user, product): purchases among the user's last five orders, target included."""
    d = BasketData(spark, data_dir)
    return features.recent_purchase_counts(d.orders, d.prior)


def user_order_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per user: largest order number (target included) and distinct orders."""
    return features.user_order_totals(BasketData(spark, data_dir).orders)


def first_purchase_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per (user, product): the order number of the first purchase."""
    d = BasketData(spark, data_dir)
    return features.first_purchase_order(d.orders, d.prior)


def product_reorder_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per product: reorder share and mean cart position over all its prior lines."""
    return features.product_rates(BasketData(spark, data_dir).prior)


def order_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct prior-line products per order, 0 for orders without lines."""
    d = BasketData(spark, data_dir)
    return features.order_sizes(d.orders, d.prior)


def user_basket_size(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per user: mean basket size, the target counting as an empty basket."""
    d = BasketData(spark, data_dir)
    return features.user_basket_size(features.order_sizes(d.orders, d.prior))


def features_filled(spark: SparkSession, data_dir: str) -> DataFrame:
    """The feature table with null one-shot share and recency counts set to 0."""
    return BasketData(spark, data_dir).features


def head_features(spark: SparkSession, data_dir: str, n: int = 5) -> DataFrame:
    """The first ``n`` feature rows in (user_id, product_id) order, numbered from 1.

    ``orderBy(...).limit(n)`` plans as a top-k (TakeOrderedAndProject): each
    task keeps its n smallest rows, so nothing but n rows per task moves.
    """
    top = BasketData(spark, data_dir).uxp.orderBy("user_id", "product_id").limit(n)
    return top.select(
        F.row_number().over(Window.orderBy("user_id", "product_id")).cast("int").alias("row_position"),
        *features.UXP_COLUMNS,
    )


def user_reorder_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per customer: prior orders and lines, distinct products, reorder share and mean gap.

    One aggregation per user over the lines of known prior orders, joined to
    one aggregation per user over the orders; both are keyed by user_id.
    """
    d = BasketData(spark, data_dir)
    return features.user_reorder_profile(d.orders, d.prior)
