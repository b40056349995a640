"""Reports on whole baskets: what is bought together, how recently, and where the basket choice loses.

Each function takes ``(spark, data_dir)``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from basketwise.operators import decision
from basketwise.operators.features import RECENT_ORDERS
from basketwise.plans.context import BasketData
from basketwise.plans.decision_jobs import train_baskets, train_truth
from basketwise.sources.sinks import materialize


def purchase_recency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per customer and product: purchases in the last five prior orders, orders and days since the last one.

    The window of five ends at the customer's latest prior order; the target order takes no
    place in it.  Days run on to the target order.
    """
    d = BasketData(spark, data_dir)
    later = Window.partitionBy("user_id").orderBy(F.desc("order_number")).rangeBetween(Window.unboundedPreceding, -1)
    prior_number = F.when(F.col("eval_set") == "prior", F.col("order_number"))
    orders = d.orders.select(
        "order_id", "user_id", "eval_set", F.col("order_number").cast("int").alias("order_number"),
        F.coalesce(F.sum("days_since_prior_order").over(later), F.lit(0.0)).alias("days_after"),
        F.max(prior_number).over(Window.partitionBy("user_id")).cast("int").alias("last"),
    ).filter(F.col("eval_set") == "prior")
    recent = F.count_if(F.col("order_number") > F.col("last") - RECENT_ORDERS)
    return (
        d.prior.select("order_id", "product_id").join(orders, "order_id").groupBy("user_id", "product_id").agg(
            recent.alias("times_last5_prior"),
            (recent / F.lit(float(RECENT_ORDERS))).alias("times_last5_prior_ratio"),
            (F.max("last") - F.max("order_number")).alias("orders_since_last"),
            # the latest purchase has the fewest days after it
            F.min("days_after").cast("double").alias("days_since_last"),
        )
    )


def product_pair_affinity(spark: SparkSession, data_dir: str, baskets_per_pair: int = 1000) -> DataFrame:
    """Products bought together in at least one of ``baskets_per_pair`` baskets, with support and lift.

    A pair is never in more baskets than either product, so products below the floor are
    dropped before baskets meet themselves; that loses no pair.
    """
    lines = materialize(BasketData(spark, data_dir).prior.select("order_id", "product_id"), "basket-products")
    total = lines.agg(F.count_distinct("order_id")).first()[0]
    counts = lines.groupBy("product_id").agg(F.count(F.lit(1)).alias("n")).filter(F.col("n") * baskets_per_pair >= total)
    frequent = lines.join(counts, "product_id")
    a = frequent.select("order_id", F.col("product_id").alias("product_a"), F.col("n").alias("n_a"))
    b = frequent.select("order_id", F.col("product_id").alias("product_b"), F.col("n").alias("n_b"))
    pairs = a.join(b, "order_id").filter("product_a < product_b").groupBy("product_a", "product_b").agg(
        F.count(F.lit(1)).alias("pair_orders"), F.first("n_a").alias("n_a"), F.first("n_b").alias("n_b")
    )
    support = F.col("pair_orders") / F.lit(total)
    return pairs.filter(F.col("pair_orders") * baskets_per_pair >= total).select(
        "product_a", "product_b", "pair_orders", support.alias("support"),
        (support / ((F.col("n_a") / F.lit(total)) * (F.col("n_b") / F.lit(total)))).alias("lift"),
    )


def submission_vs_truth_by_basket_size(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean F1 of the chosen baskets per true basket size of the train orders."""
    d = BasketData(spark, data_dir)
    baskets = materialize(train_baskets(d), "train-baskets")
    truth = train_truth(d)
    sizes = truth.select("order_id", F.size("truth").alias("true_size")).join(
        baskets.select("order_id", F.size("basket").alias("predicted_size")), "order_id", "left"
    )
    scored = decision.basket_f1(decision.basket_counts(baskets, truth)).select("order_id", "f1")
    return scored.join(sizes, "order_id").groupBy("true_size").agg(
        F.count(F.lit(1)).alias("orders"),
        F.avg(F.coalesce("predicted_size", F.lit(0))).alias("mean_predicted_size"),
        F.avg("f1").alias("mean_f1"),
    )
