"""Catalogue reports: categories, product statistics and department counts.

Each function takes ``(spark, data_dir)`` and returns a lazy DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from basketwise.operators import catalogue, features
from basketwise.plans.context import BasketData
from basketwise.sources.readers import read_raw


def _categorized(spark: SparkSession, data_dir: str) -> DataFrame:
    raw = read_raw(spark, data_dir)
    return catalogue.categorize_products(raw.products, raw.aisles, raw.departments)


def _stats(spark: SparkSession, data_dir: str) -> DataFrame:
    d = BasketData(spark, data_dir)
    cats = catalogue.categorize_products(d.raw.products, d.raw.aisles, d.raw.departments)
    return catalogue.product_stats(features.product_line_rates(d.orders, d.prior), cats)


def categorized_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Catalogue products with aisle and department names."""
    return _categorized(spark, data_dir)


def department_product_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Catalogue products per department (entries, not purchases)."""
    return catalogue.department_product_counts(_categorized(spark, data_dir))


def department_purchase_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of distinct prior lines falling in each department."""
    d = BasketData(spark, data_dir)
    cats = catalogue.categorize_products(d.raw.products, d.raw.aisles, d.raw.departments)
    return catalogue.department_purchase_share(d.prior, cats)


def product_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per purchased, categorised product: reorder ratio and mean cart position."""
    return _stats(spark, data_dir)


def top_reordered_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten products with the highest reorder ratio."""
    return catalogue.top_reordered_products(_stats(spark, data_dir))


def first_in_cart_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Products always put first in the cart."""
    return catalogue.first_in_cart_products(_stats(spark, data_dir))


def high_reorder_departments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per department, products with a reorder ratio above one half."""
    return catalogue.high_reorder_departments(_stats(spark, data_dir))


def first_in_cart_departments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per department, products always put first in the cart."""
    return catalogue.count_by(catalogue.first_in_cart_products(_stats(spark, data_dir)), "department")


def first_in_cart_aisles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per aisle, products always put first in the cart."""
    return catalogue.count_by(catalogue.first_in_cart_products(_stats(spark, data_dir)), "aisle")


def department_members(spark: SparkSession, data_dir: str) -> DataFrame:
    """Catalogue products under the catch-all departments other and bulk."""
    return catalogue.department_members(_categorized(spark, data_dir))


def sample_department_products(
    spark: SparkSession, data_dir: str, department: str = "other", n: int = 10, seed: int = 42
) -> DataFrame:
    """A seeded uniform sample of ``n`` products of one catch-all department."""
    members = catalogue.department_members(_categorized(spark, data_dir), (department,))
    return catalogue.sample_rows(members, n, seed, "product_id")


def department_reorder_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per department: distinct prior lines and the share of them that are reorders.

    Lines are reduced per product first (partial aggregation), so the product
    in most baskets is one row per task before meeting the catalogue.
    """
    d = BasketData(spark, data_dir)
    cats = catalogue.categorize_products(d.raw.products, d.raw.aisles, d.raw.departments)
    return catalogue.department_reorder_share(d.prior, cats)
