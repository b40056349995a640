"""Profiling and data checks of the raw feed.

Reports are single aggregations wherever possible: one pass computes a
statistic for every column at once and ``stack``-style unpivoting turns the
one wide row into one row per column.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from basketwise.operators.quantiles import exact_quantiles
from basketwise.sources.layout import dealt

QUARTILES = [0.25, 0.5, 0.75]


def unpivot_row(wide: DataFrame, columns: list[str], names: list[str], value_name: str) -> DataFrame:
    """Turn one wide row (a value per column) into rows (column_name, value)."""
    return wide.select(
        F.explode(
            F.array(
                *[
                    F.struct(F.lit(n).alias("column_name"), F.col(c).alias(value_name))
                    for c, n in zip(columns, names)
                ]
            )
        ).alias("kv")
    ).select("kv.*")


def null_counts(df: DataFrame) -> DataFrame:
    """(column_name, null_count) for every column, in one pass."""
    cols = df.columns
    wide = df.agg(*[F.count_if(F.col(c).isNull()).alias(f"c{i}") for i, c in enumerate(cols)])
    return unpivot_row(wide, [f"c{i}" for i in range(len(cols))], cols, "null_count")


def distinct_counts(df: DataFrame) -> DataFrame:
    """(column_name, distinct_count) of non-null values, exact."""
    cols = df.columns
    wide = df.agg(*[F.count_distinct(c).alias(f"c{i}") for i, c in enumerate(cols)])
    return unpivot_row(wide, [f"c{i}" for i in range(len(cols))], cols, "distinct_count")


def approx_distinct_counts(df: DataFrame, rsd: float = 0.01) -> DataFrame:
    """(column_name, distinct_estimate) with HyperLogLog++ at relative error ``rsd``."""
    cols = df.columns
    wide = df.agg(
        *[F.approx_count_distinct(c, rsd).alias(f"c{i}") for i, c in enumerate(cols)]
    )
    return unpivot_row(wide, [f"c{i}" for i in range(len(cols))], cols, "distinct_estimate")


def describe_numeric(df: DataFrame, columns: list[str]) -> DataFrame:
    """count, mean, sample std, min, exact quartiles and max of each column.

    Quartiles interpolate linearly at position q*(n-1), as
    :func:`~basketwise.operators.quantiles.exact_quantiles` computes them.
    """
    stats = []
    for i, c in enumerate(columns):
        x = F.col(c).cast("double")
        stats += [
            F.count(c).alias(f"count{i}"),
            F.avg(x).alias(f"mean{i}"),
            F.stddev_samp(x).alias(f"std{i}"),
            F.min(x).alias(f"min{i}"),
            F.max(x).alias(f"max{i}"),
        ]
    wide = df.agg(*stats)
    rows = wide.select(
        F.explode(
            F.array(
                *[
                    F.struct(
                        F.lit(c).alias("column_name"),
                        F.col(f"count{i}").alias("count"),
                        F.col(f"mean{i}").alias("mean"),
                        F.col(f"std{i}").alias("std"),
                        F.col(f"min{i}").alias("min"),
                        F.col(f"max{i}").alias("max"),
                    )
                    for i, c in enumerate(columns)
                ]
            )
        ).alias("kv")
    ).select("kv.*")
    q = (
        exact_quantiles(df, columns, QUARTILES)
        .groupBy("column_name")
        .pivot("q", QUARTILES)
        .agg(F.first("value"))
    )
    q = q.select(
        "column_name",
        *[F.col(f"`{v}`").alias(n) for v, n in zip(QUARTILES, ["q25", "q50", "q75"])],
    )
    return rows.join(q, "column_name", "left").select(
        "column_name", "count", "mean", "std", "min", "q25", "q50", "q75", "max"
    )


def describe_text(df: DataFrame, column: str) -> DataFrame:
    """count, distinct values, most frequent value (ties to the smallest) and its count."""
    freq = df.filter(F.col(column).isNotNull()).groupBy(column).agg(F.count(F.lit(1)).alias("n"))
    top = freq.agg(
        F.sum("n").alias("count"),
        F.count(F.lit(1)).alias("unique"),
        F.min_by(column, F.struct(-F.col("n"), F.col(column))).alias("top"),
        F.max("n").alias("freq"),
    )
    return top.select(F.lit(column).alias("column_name"), "count", "unique", "top", "freq")


def table_info(name: str, df: DataFrame) -> DataFrame:
    """(table_name, column_name, position, data_type, non_null, rows) of one table."""
    cols = df.columns
    types = [f.dataType.simpleString() for f in df.schema.fields]
    wide = df.agg(
        F.count(F.lit(1)).alias("rows"),
        *[F.count(c).alias(f"c{i}") for i, c in enumerate(cols)],
    )
    return wide.select(
        F.explode(
            F.array(
                *[
                    F.struct(
                        F.lit(c).alias("column_name"),
                        F.lit(i + 1).alias("position"),
                        F.lit(t).alias("data_type"),
                        F.col(f"c{i}").alias("non_null"),
                    )
                    for i, (c, t) in enumerate(zip(cols, types))
                ]
            )
        ).alias("kv"),
        "rows",
    ).select(F.lit(name).alias("table_name"), "kv.*", "rows")


def table_shape(name: str, df: DataFrame) -> DataFrame:
    """(table_name, rows, distinct_rows, columns) of one table."""
    per_row = df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("copies"))
    return per_row.agg(
        F.sum("copies").alias("rows"), F.count(F.lit(1)).alias("distinct_rows")
    ).select(
        F.lit(name).alias("table_name"),
        F.coalesce("rows", F.lit(0)).cast("long").alias("rows"),
        "distinct_rows",
        F.lit(len(df.columns)).alias("columns"),
    )


def eval_set_split(orders: DataFrame) -> DataFrame:
    """Per normalised eval_set: distinct orders and distinct users."""
    return orders.groupBy("eval_set").agg(
        F.count_distinct("order_id").alias("orders"),
        F.count_distinct("user_id").alias("users"),
    )


def first_orders_null_gap(distinct_orders: DataFrame) -> DataFrame:
    """Orders with a null gap, flagged by whether they are first orders."""
    return distinct_orders.filter(F.col("days_since_prior_order").isNull()).select(
        "order_id", "user_id", "order_number", (F.col("order_number") == 1).alias("is_first")
    )


def zero_gap_first_orders(distinct_orders: DataFrame) -> DataFrame:
    """First orders claiming a zero-day gap (should be none)."""
    return distinct_orders.filter(
        (F.col("order_number") == 1) & (F.col("days_since_prior_order") == 0)
    ).select("order_id", "user_id")


def first_order_gap_values(distinct_orders: DataFrame) -> DataFrame:
    """Distinct gap values on first orders (null is a value) with their order counts."""
    return (
        distinct_orders.filter(F.col("order_number") == 1)
        .groupBy(F.col("days_since_prior_order").alias("gap_value"))
        .agg(F.count(F.lit(1)).alias("orders"))
    )


def order_id_overlap(
    line_table: str, lines: DataFrame, orders: DataFrame, eval_set: str
) -> DataFrame:
    """Distinct order ids of a line table against those of one eval_set."""
    in_lines = lines.select("order_id").distinct().withColumn("l", F.lit(1))
    in_set = (
        orders.filter(F.col("eval_set") == eval_set)
        .select("order_id")
        .distinct()
        .withColumn("s", F.lit(1))
    )
    return (
        in_lines.join(in_set, "order_id", "full")
        .agg(
            F.count("l").alias("line_orders"),
            F.count("s").alias("set_orders"),
            F.count_if(F.col("l").isNotNull() & F.col("s").isNotNull()).alias("common_orders"),
        )
        .select(
            F.lit(line_table).alias("line_table"),
            F.lit(eval_set).alias("eval_set"),
            "line_orders",
            "set_orders",
            "common_orders",
        )
    )


def orphan_lines(
    line_table: str, lines: DataFrame, order_ids: DataFrame, product_ids: DataFrame
) -> DataFrame:
    """Two rows: lines whose order or product is unknown, with distinct offending ids.

    ``order_ids`` and ``product_ids`` are the distinct known keys.  The
    anti-joins keep repeats, since rows are counted as read; aggregates without
    grouping always yield a row, so a zero count is still reported.
    """
    def fault(reason: str, known: DataFrame, key: str) -> DataFrame:
        return (
            lines.select(key)
            .join(known, key, "left_anti")
            .agg(F.count(F.lit(1)).alias("rows"), F.count_distinct(key).alias("distinct_ids"))
            .select(F.lit(line_table).alias("line_table"), F.lit(reason).alias("reason"), "rows", "distinct_ids")
        )

    return fault("unknown_order", order_ids, "order_id").unionByName(
        fault("unknown_product", product_ids, "product_id")
    )


def reordered_flag_check(tagged_lines: DataFrame) -> DataFrame:
    """Lines whose reordered flag contradicts the user's own history.

    ``tagged_lines``: distinct lines of known orders with line_table, user_id
    and order_number.  expected = 1 when the user bought the product in an
    order with a smaller order_number; the window is keyed by (user, product),
    a group bounded by the user's number of orders.
    """
    first = F.min("order_number").over(Window.partitionBy("user_id", "product_id"))
    return (
        tagged_lines.withColumn(
            "expected", F.when(F.col("order_number") > first, 1).otherwise(0)
        )
        .filter(F.col("reordered").isNotNull() & (F.col("reordered") != F.col("expected")))
        .select("line_table", "order_id", "product_id", "reordered", "expected")
    )


def order_sequence_check(orders: DataFrame, parts: int | None = None) -> DataFrame:
    """Users whose orders are not numbered 1..n with exactly one target, the last.

    Orders are dealt by user once, into ``parts``.  A user's ids and numbers are gathered as sets
    there, since two distinct counts would copy every order and shuffle the copies twice.
    """
    target = F.col("eval_set").isin("train", "test")
    per_user = dealt(orders.select("user_id", "order_id", "order_number", "eval_set"), "user_id", parts).groupBy("user_id").agg(
        F.size(F.collect_set("order_id")).cast("long").alias("n_orders"),
        F.max("order_number").cast("int").alias("max_order_number"),
        F.size(F.collect_set("order_number")).cast("long").alias("n_numbers"),
        F.count_if(target).alias("n_targets"),
        F.max(F.when(target, F.col("order_number"))).alias("_last_target"),
    )
    return per_user.select(
        "user_id",
        "n_orders",
        "max_order_number",
        "n_numbers",
        "n_targets",
        F.coalesce(F.col("_last_target") == F.col("max_order_number"), F.lit(False)).alias(
            "target_is_last"
        ),
    ).filter(
        (F.col("n_numbers") != F.col("n_orders"))
        | (F.col("max_order_number") != F.col("n_orders"))
        | (F.col("n_targets") != 1)
        | ~F.col("target_is_last")
    )
