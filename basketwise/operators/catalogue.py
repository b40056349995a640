"""Catalogue analysis: products with their aisle and department names, and
per-product purchase statistics.

Lines are reduced to one row per product before they meet the catalogue.  The join
strategy is left to adaptive execution, which knows the measured sizes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

CATEGORIZED_COLUMNS = ("product_id", "product_name", "aisle", "department")
STATS_COLUMNS = (*CATEGORIZED_COLUMNS, "reorder_ratio", "mean_add_to_cart_order")

# Catch-all departments listed for inspection.
CATCH_ALL_DEPARTMENTS = ("other", "bulk")


def categorize_products(products: DataFrame, aisles: DataFrame, departments: DataFrame) -> DataFrame:
    """Products with aisle and department names; unknown or null categories drop out."""
    return (
        products.join(aisles, "aisle_id")
        .join(departments, "department_id")
        .select(*CATEGORIZED_COLUMNS)
    )


def department_product_counts(categorized: DataFrame) -> DataFrame:
    """Catalogue entries per department."""
    return categorized.groupBy("department").agg(F.count(F.lit(1)).alias("products"))


def department_purchase_share(lines: DataFrame, categorized: DataFrame) -> DataFrame:
    """Share of categorised lines per department.

    Lines are aggregated per product first (partial aggregation, so the hot
    product never concentrates), then the per-product counts meet the
    catalogue.
    """
    per_product = lines.groupBy("product_id").agg(F.count(F.lit(1)).alias("n"))
    per_dept = (
        per_product.join(categorized.select("product_id", "department"), "product_id")
        .groupBy("department")
        .agg(F.sum("n").alias("lines"))
    )
    total = F.sum("lines").over(Window.partitionBy())  # a few dozen department rows
    return per_dept.select("department", "lines", (F.col("lines") / total).alias("share"))


def product_stats(products: DataFrame, categorized: DataFrame) -> DataFrame:
    """Reorder ratio and mean cart position of each product with a known buyer and a category.

    ``products`` has one row per product (see :func:`basketwise.operators.features.product_line_rates`).
    """
    return products.filter("buyers > 0").join(categorized, "product_id").select(*STATS_COLUMNS)


def top_reordered_products(stats: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` products with the highest reorder ratio, ties by product_id."""
    top = (
        stats.filter(F.col("reorder_ratio").isNotNull())
        .orderBy(F.desc("reorder_ratio"), "product_id")
        .limit(k)
    )
    order = Window.orderBy(F.desc("reorder_ratio"), "product_id")
    return top.select(F.row_number().over(order).cast("int").alias("rank"), *STATS_COLUMNS)


def first_in_cart_products(stats: DataFrame) -> DataFrame:
    """Products whose every counted line had cart position 1."""
    return stats.filter(F.col("mean_add_to_cart_order") == 1)


def count_by(df: DataFrame, column: str) -> DataFrame:
    """Rows per value of ``column`` as ``products``."""
    return df.groupBy(column).agg(F.count(F.lit(1)).alias("products"))


def high_reorder_departments(stats: DataFrame, threshold: float = 0.5) -> DataFrame:
    """Per department, products whose reorder ratio exceeds ``threshold``."""
    return count_by(stats.filter(F.col("reorder_ratio") > threshold), "department")


def department_members(categorized: DataFrame, departments=CATCH_ALL_DEPARTMENTS) -> DataFrame:
    """Catalogue products filed under the given department names."""
    return categorized.filter(F.col("department").isin(*departments))


def sample_rows(df: DataFrame, n: int, seed: int, key: str) -> DataFrame:
    """``min(n, rows)`` rows chosen uniformly by a seeded hash of ``key``.

    Ranking by ``xxhash64(key, seed)`` makes every row equally likely and the
    choice independent of partitioning, so the same seed and input always give
    the same rows; ``orderBy(...).limit(n)`` runs as a distributed top-k.
    """
    return df.orderBy(F.xxhash64(F.col(key), F.lit(seed)), key).limit(n)


def department_reorder_share(lines: DataFrame, categorized: DataFrame) -> DataFrame:
    """Per department: categorised lines and the reorder share among their known flags."""
    per_product = lines.groupBy("product_id").agg(
        F.count(F.lit(1)).alias("n"),
        F.sum("reordered").alias("reorders"),
        F.count("reordered").alias("flagged"),
    )
    return (
        per_product.join(categorized.select("product_id", "department"), "product_id")
        .groupBy("department")
        .agg(F.sum("n").alias("lines"), (F.sum("reorders") / F.sum("flagged")).alias("reorder_share"))
    )
