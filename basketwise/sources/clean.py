"""Cleaning rules shared by every job.

Orders: exact repeated rows count once and eval_set is normalised (trimmed of
blanks and tabs, lower-cased).  Lines: one row per (order_id, product_id), the
row with the smallest non-null add_to_cart_order winning, so repeats and
re-adds count once.

Both cleaned tables come out hash-partitioned by ``order_id``.  The line
table is the largest input; clustering it once by order id lets the
de-duplication, the per-order counts and the join to orders all run without
shuffling it again.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from basketwise.functions.text import is_known_eval_set, normalised_eval_set
from basketwise.sources.layout import dealt

ORDER_COLUMNS = (
    "order_id",
    "user_id",
    "eval_set",
    "order_number",
    "order_dow",
    "order_hour_of_day",
    "days_since_prior_order",
)

LINE_COLUMNS = ("order_id", "product_id", "add_to_cart_order", "reordered")

NO_CART = 1 << 15  # above every cart position
_NO_FLAG = 1 << 8  # above every flag, counted from 0


def clean_orders(orders: DataFrame, known_eval_sets_only: bool = False, parts: int | None = None) -> DataFrame:
    """Distinct raw orders with eval_set normalised.

    Copies of an order are equal in every column, so dropping exact repeats
    leaves one row per order id.  order_id and user_id are never null in the
    feed; the explicit filter states it once, ahead of the shuffle, so that
    every consumer of the cleaned table shares one identical exchange.  With ``known_eval_sets_only`` rows whose
    normalised eval_set is not prior, train or test are left out.  ``parts`` is the number of parts
    that orders and lines are dealt to, the same for both.
    """
    out = (
        dealt(orders.filter(F.col("order_id").isNotNull() & F.col("user_id").isNotNull()), "order_id", parts)
        .dropDuplicates()
        .withColumn("eval_set", normalised_eval_set("eval_set"))
    )
    if known_eval_sets_only:
        out = out.filter(is_known_eval_set("eval_set"))
    return out.select(*ORDER_COLUMNS)


def as_one_number(cart: Column, flag: Column) -> Column:
    """Cart position and reordered flag as one number that sorts like the two, nulls last."""
    position = F.coalesce(cart.cast("int"), F.lit(NO_CART))
    return position * 512 + F.coalesce(flag.cast("int") + 128, F.lit(_NO_FLAG))


def dedupe_lines(lines: DataFrame, parts: int | None = None) -> DataFrame:
    """One row per (order_id, product_id).

    The kept row is the one with the smallest non-null add_to_cart_order, with
    that row's reordered flag; a pair whose cart positions are all null keeps a
    null position and the smallest flag among its rows.  Position and flag
    travel as one number that sorts like the two, nulls last: one small value
    to shuffle and to keep per line.  order_id and product_id are never null in
    the feed; the explicit filter keeps the exchange identical for all consumers.
    """
    known = lines.filter(F.col("order_id").isNotNull() & F.col("product_id").isNotNull()).select(
        "order_id", "product_id", as_one_number(F.col("add_to_cart_order"), F.col("reordered")).alias("_first")
    )
    cart, flag = F.shiftright("_first", 9), F.col("_first").bitwiseAND(511)
    return dealt(known, "order_id", parts).groupBy("order_id", "product_id").agg(F.min("_first").alias("_first")).select(
        "order_id",
        "product_id",
        F.when(cart != NO_CART, cart).cast("smallint").alias("add_to_cart_order"),
        F.when(flag != _NO_FLAG, flag - 128).cast("tinyint").alias("reordered"),
    )


def lines_with_known_order(lines: DataFrame, orders: DataFrame) -> DataFrame:
    """Cleaned lines joined to their order (inner: lines of unknown orders drop out).

    Adds user_id, eval_set and order_number.  Both inputs are clustered by
    order_id, so the join needs no further exchange.
    """
    o = orders.select("order_id", "user_id", "eval_set", "order_number")
    return lines.join(o, "order_id", "inner")
