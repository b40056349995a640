"""Order lines made consistent: cart positions without gaps, reordered flags from the history."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from basketwise.sources.clean import as_one_number
from basketwise.sources.layout import dealt


def repaired_lines(orders: DataFrame, lines: DataFrame, parts: int | None = None) -> DataFrame:
    """One row per line of a known order, with position and flag derived anew.

    ``lines`` are raw lines with their ``line_table``; rows of one table, order and product
    are one line.  Positions follow the smallest position read (lines without one come last,
    ties by product).  A line is a reorder if the customer has the product in an order with a
    smaller number, in either table.  ``corrected`` tells that no row read held these values.
    Lines are clustered by order once; the flags need one more shuffle, by customer.  There a
    line only brings along which flags were read with its derived position.
    """
    numbered = orders.select("order_id", "user_id", "order_number").hint("shuffle_hash")
    read = lines.select("line_table", "order_id", "product_id", as_one_number(F.col("add_to_cart_order"), F.col("reordered")).alias("row"))
    known = (
        dealt(read, "order_id", parts)
        .groupBy("line_table", "order_id", "product_id")
        .agg(F.collect_set("row").alias("rows_read"))
        .join(numbered, "order_id")
        .withColumn("position", F.shiftright(F.array_min("rows_read"), 9))
    )
    cart = Window.partitionBy("line_table", "order_id").orderBy("position", "product_id")
    placed = known.withColumn("add_to_cart_order", F.row_number().over(cart).cast("smallint"))

    def was_read(flag: int) -> Column:
        return F.array_contains("rows_read", as_one_number(F.col("add_to_cart_order"), F.lit(flag)))

    flags_read = placed.withColumns({"read_0": was_read(0), "read_1": was_read(1)})
    first_bought = F.min("order_number").over(Window.partitionBy("user_id", "product_id"))
    derived = dealt(flags_read.drop("rows_read", "position"), "user_id", parts).withColumn(
        "reordered", (first_bought < F.col("order_number")).cast("tinyint")
    )
    unchanged = F.when(F.col("reordered") == 1, F.col("read_1")).otherwise(F.col("read_0"))
    return derived.select(
        "line_table", "order_id", "product_id", "add_to_cart_order", "reordered", (~unchanged).alias("corrected")
    )
