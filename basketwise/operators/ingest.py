"""Validation rules of the raw feed and the split into clean and quarantined rows.

A row breaks a rule only through a non-null value: nulls are kept as they
are.  Lines of unknown orders or products are kept as well -- they are data
gaps, not invalid rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from basketwise.functions.text import is_known_eval_set, normalised_eval_set


def _between(col: str, lo: float, hi: float) -> Column:
    return F.col(col).between(lo, hi)


def order_rules() -> dict[str, Column]:
    """Rule name -> condition that holds when the rule is broken (null when undecidable)."""
    return {
        "eval_set_unknown": ~is_known_eval_set(normalised_eval_set("eval_set")),
        "order_number_below_1": F.col("order_number") < 1,
        "order_dow_out_of_range": ~_between("order_dow", 0, 6),
        "order_hour_out_of_range": ~_between("order_hour_of_day", 0, 23),
        "gap_out_of_range": ~_between("days_since_prior_order", 0, 30),
    }


def line_rules() -> dict[str, Column]:
    return {
        "cart_position_below_1": F.col("add_to_cart_order") < 1,
        "reordered_not_0_or_1": ~F.col("reordered").isin(0, 1),
    }


RULES = {
    "basket_orders": order_rules,
    "prior_lines": line_rules,
    "train_lines": line_rules,
}


def with_violations(distinct_rows: DataFrame, table: str) -> DataFrame:
    """Adds ``violations``: the names of the rules the row breaks (empty when valid)."""
    rules = RULES.get(table, dict)()
    if not rules:
        return distinct_rows.withColumn("violations", F.array().cast("array<string>"))
    flags = F.array(*[F.when(cond, F.lit(name)) for name, cond in rules.items()])
    return distinct_rows.withColumn("violations", F.filter(flags, lambda x: x.isNotNull()))


def distinct_with_copies(raw: DataFrame) -> DataFrame:
    """Distinct rows (nulls equal) with ``copies``, the number of raw rows each stands for."""
    return raw.groupBy(*raw.columns).agg(F.count(F.lit(1)).alias("copies"))


def clean_rows(checked: DataFrame, table: str, columns: list[str]) -> DataFrame:
    """Valid distinct rows in their declared layout; orders get the normalised eval_set."""
    valid = checked.filter(F.size("violations") == 0)
    if table == "basket_orders":
        valid = valid.withColumn("eval_set", normalised_eval_set("eval_set"))
    return valid.select(*columns)


def ingest_report(table: str, checked: DataFrame) -> DataFrame:
    """One row: rows read, repeated rows, invalid rows and rows written."""
    invalid = F.size("violations") > 0
    return checked.agg(
        F.coalesce(F.sum("copies"), F.lit(0)).cast("long").alias("rows_read"),
        F.coalesce(F.sum(F.col("copies") - 1), F.lit(0)).cast("long").alias("repeated_rows"),
        F.count_if(invalid).alias("invalid_rows"),
        F.count_if(~invalid).alias("rows_written"),
    ).select(F.lit(table).alias("table_name"), "rows_read", "repeated_rows", "invalid_rows", "rows_written")
