"""Profiling reports and data checks over the raw tables.

Each function takes ``(spark, data_dir)`` and returns a lazy DataFrame.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basketwise.operators import profile
from basketwise.plans.context import BasketData
from basketwise.sources.readers import read_raw

ORDER_NUMERIC = [
    "order_id",
    "user_id",
    "order_number",
    "order_dow",
    "order_hour_of_day",
    "days_since_prior_order",
]
LINE_NUMERIC = ["order_id", "product_id", "add_to_cart_order", "reordered"]


def _union(frames: list[DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, frames)


def eval_set_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Orders and customers per normalised eval_set."""
    return profile.eval_set_split(BasketData(spark, data_dir).orders)


def first_orders_null_gap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Orders with a null gap and whether each is the customer's first order."""
    raw = read_raw(spark, data_dir)
    return profile.first_orders_null_gap(raw.orders.dropDuplicates())


def zero_gap_first_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """First orders that claim a zero-day gap; empty on a clean feed."""
    raw = read_raw(spark, data_dir)
    return profile.zero_gap_first_orders(raw.orders.dropDuplicates())


def first_order_gap_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Gap values seen on first orders with how many first orders have each."""
    raw = read_raw(spark, data_dir)
    return profile.first_order_gap_values(raw.orders.dropDuplicates())


def order_id_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Order ids of each line table against those of its eval_set."""
    d = BasketData(spark, data_dir)
    return profile.order_id_overlap(
        "prior_lines", d.raw.prior_lines, d.orders, "prior"
    ).unionByName(profile.order_id_overlap("train_lines", d.raw.train_lines, d.orders, "train"))


def orphan_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Line rows pointing to an unknown order or product, per line table."""
    raw = read_raw(spark, data_dir)
    order_ids = raw.orders.select("order_id").distinct()
    product_ids = raw.products.select("product_id").distinct()
    return profile.orphan_lines("prior_lines", raw.prior_lines, order_ids, product_ids).unionByName(
        profile.orphan_lines("train_lines", raw.train_lines, order_ids, product_ids)
    )


def reordered_flag_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines whose reordered flag disagrees with the customer's purchase history."""
    d = BasketData(spark, data_dir)
    o = d.orders.select("order_id", "user_id", "order_number")
    tagged = d.prior.withColumn("line_table", F.lit("prior_lines")).unionByName(
        d.train.withColumn("line_table", F.lit("train_lines"))
    )
    return profile.reordered_flag_check(tagged.join(o, "order_id"))


def order_sequence_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customers whose history is not numbered 1..n with one target order last."""
    d = BasketData(spark, data_dir)
    return profile.order_sequence_check(d.orders, d.parts)


def null_profile_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Null count of each column of the raw orders, as read."""
    return profile.null_counts(read_raw(spark, data_dir).orders)


def null_profile_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Null count of each column of the feature table before filling."""
    return profile.null_counts(BasketData(spark, data_dir).uxp)


def distinct_counts_first_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct non-null values per column among first orders (eval_set as read)."""
    raw = read_raw(spark, data_dir)
    return profile.distinct_counts(raw.orders.dropDuplicates().filter(F.col("order_number") == 1))


def describe_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summary statistics of each column of the raw prior lines."""
    return profile.describe_numeric(read_raw(spark, data_dir).prior_lines, LINE_NUMERIC)


def describe_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summary of every raw order column: modes for text, statistics for numbers."""
    orders = read_raw(spark, data_dir).orders
    text = profile.describe_text(orders, "eval_set").select(
        "column_name",
        "count",
        "unique",
        "top",
        "freq",
        *[F.lit(None).cast("double").alias(c) for c in ("mean", "std", "min", "q25", "q50", "q75", "max")],
    )
    num = profile.describe_numeric(orders, ORDER_NUMERIC).select(
        "column_name",
        "count",
        F.lit(None).cast("long").alias("unique"),
        F.lit(None).cast("string").alias("top"),
        F.lit(None).cast("long").alias("freq"),
        "mean",
        "std",
        "min",
        "q25",
        "q50",
        "q75",
        "max",
    )
    return text.unionByName(num)


def table_info(spark: SparkSession, data_dir: str) -> DataFrame:
    """Type and non-null count of every column of the six raw tables."""
    raw = read_raw(spark, data_dir)
    return _union([profile.table_info(n, df) for n, df in raw.by_name().items()])


def table_shapes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows, distinct rows and columns of the six raw tables."""
    raw = read_raw(spark, data_dir)
    return _union([profile.table_shape(n, df) for n, df in raw.by_name().items()])


def approx_distinct_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """HyperLogLog estimates of distinct values per column of orders and prior lines."""
    raw = read_raw(spark, data_dir)
    return profile.approx_distinct_counts(raw.orders).select(
        F.lit("basket_orders").alias("table_name"), "*"
    ).unionByName(
        profile.approx_distinct_counts(raw.prior_lines).select(
            F.lit("prior_lines").alias("table_name"), "*"
        )
    )


def approx_line_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate quartiles and tail percentiles of cart position and basket size."""
    qs = [0.25, 0.5, 0.75, 0.9, 0.99]
    lines = read_raw(spark, data_dir).prior_lines
    sizes = lines.groupBy("order_id").agg(F.count_distinct("product_id").alias("v"))
    cart = lines.select(F.col("add_to_cart_order").alias("v"))

    def approx(measure: str, df: DataFrame) -> DataFrame:
        return df.agg(F.percentile_approx(F.col("v").cast("double"), qs, 10_000).alias("vals")).select(
            F.lit(measure).alias("measure"),
            F.posexplode("vals").alias("i", "value"),
        ).select("measure", F.element_at(F.array(*[F.lit(q) for q in qs]), F.col("i") + 1).alias("q"), "value")

    return approx("add_to_cart_order", cart).unionByName(approx("basket_size", sizes))


def approx_product_buyers(spark: SparkSession, data_dir: str) -> DataFrame:
    """HyperLogLog estimate of distinct buyers per product.

    Partial aggregation merges sketches per task, so the hot product costs one
    sketch per task rather than a hot partition.  A sketch stays a short list while a
    product has few buyers and grows to its full size (error about 1%) only for popular ones.
    """
    d = BasketData(spark, data_dir)
    orders = d.raw.orders.select("order_id", "user_id").dropDuplicates(["order_id"])
    lines = d.raw.prior_lines.select("order_id", "product_id")
    return (
        lines.join(orders, "order_id")
        .groupBy("product_id")
        .agg(F.hll_sketch_estimate(F.hll_sketch_agg("user_id", F.lit(14))).alias("buyers_estimate"))
    )
