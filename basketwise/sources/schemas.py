"""Declared schemas of the six raw tables.

Ids are 64-bit integers; small counters keep their narrow types so that a
scan never widens them.  ``read_table`` applies these schemas to every read,
so a file whose physical types disagree fails at the scan instead of
producing silently widened or truncated values.
"""

from __future__ import annotations

from pyspark.sql import types as T

ORDERS = T.StructType(
    [
        T.StructField("order_id", T.LongType()),
        T.StructField("user_id", T.LongType()),
        T.StructField("eval_set", T.StringType()),
        T.StructField("order_number", T.ShortType()),
        T.StructField("order_dow", T.ByteType()),
        T.StructField("order_hour_of_day", T.ByteType()),
        T.StructField("days_since_prior_order", T.FloatType()),
    ]
)

ORDER_LINES = T.StructType(
    [
        T.StructField("order_id", T.LongType()),
        T.StructField("product_id", T.LongType()),
        T.StructField("add_to_cart_order", T.ShortType()),
        T.StructField("reordered", T.ByteType()),
    ]
)

PRODUCTS = T.StructType(
    [
        T.StructField("product_id", T.LongType()),
        T.StructField("product_name", T.StringType()),
        T.StructField("aisle_id", T.LongType()),
        T.StructField("department_id", T.LongType()),
    ]
)

AISLES = T.StructType(
    [T.StructField("aisle_id", T.LongType()), T.StructField("aisle", T.StringType())]
)

DEPARTMENTS = T.StructType(
    [
        T.StructField("department_id", T.LongType()),
        T.StructField("department", T.StringType()),
    ]
)

# Table name -> declared schema.  The two line tables share one layout.
SCHEMAS: dict[str, T.StructType] = {
    "basket_orders": ORDERS,
    "prior_lines": ORDER_LINES,
    "train_lines": ORDER_LINES,
    "products": PRODUCTS,
    "aisles": AISLES,
    "departments": DEPARTMENTS,
}

RAW_TABLES: tuple[str, ...] = tuple(SCHEMAS)

# The three words an order's eval_set may take after normalisation.
EVAL_SETS: tuple[str, ...] = ("prior", "train", "test")
