"""How far two frames differ in the distribution of their columns."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from basketwise.sources.sinks import materialize


def _value_counts(frame: DataFrame, columns: list[str], side: int) -> DataFrame:
    """(feature, value, n_0, n_1): rows per distinct value, counted in ``n_<side>``."""
    values = F.array(*(F.struct(F.lit(c).alias("feature"), F.round(F.col(c).cast("double"), 9).alias("value")) for c in columns))
    counts = [F.count(F.lit(1)).alias("n_0"), F.lit(0).cast("long").alias("n_1")]
    if side:
        counts = [F.lit(0).cast("long").alias("n_0"), F.count(F.lit(1)).alias("n_1")]
    return frame.select(F.inline(values)).filter("value is not null").groupBy("feature", "value").agg(*counts)


def distribution_gaps(train: DataFrame, test: DataFrame, columns: list[str]) -> DataFrame:
    """Per column: values and mean in both frames, and the largest gap between their distribution functions.

    This is the two-sample Kolmogorov-Smirnov distance.  Distinct values are sorted into ranges
    over all tasks; each range adds up its own counts and starts from the totals of those below
    it, so no task needs all values of a column.
    """
    both = _value_counts(train, columns, 0).unionByName(_value_counts(test, columns, 1))
    counts = both.groupBy("feature", "value").agg(F.sum("n_0").alias("n_0"), F.sum("n_1").alias("n_1"))
    ranged = counts.repartitionByRange("feature", "value").withColumn("part", F.spark_partition_id())
    ranged = materialize(ranged, "value-counts")
    parts = ranged.groupBy("feature", "part").agg(
        *(F.sum(c).alias(f"part_{c}") for c in ("n_0", "n_1")),
        *(F.sum(F.col("value") * F.col(c)).alias(f"sum_{c}") for c in ("n_0", "n_1")),
    )
    below = Window.partitionBy("feature").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    whole = Window.partitionBy("feature")
    parts = parts.select(
        "feature", "part",
        *(F.coalesce(F.sum(f"part_{c}").over(below), F.lit(0)).alias(f"below_{c}") for c in ("n_0", "n_1")),
        *(F.sum(f"part_{c}").over(whole).alias(f"all_{c}") for c in ("n_0", "n_1")),
        *(F.sum(f"sum_{c}").over(whole).alias(f"sum_{c}") for c in ("n_0", "n_1")),
    )
    upto = Window.partitionBy("feature", "part").orderBy("value")

    def share(c: str) -> F.Column:
        return (F.col(f"below_{c}") + F.sum(c).over(upto)) / F.nullif(F.col(f"all_{c}"), F.lit(0))

    gaps = ranged.join(parts, ["feature", "part"]).withColumn("gap", F.abs(share("n_0") - share("n_1")))
    found = gaps.groupBy("feature").agg(
        F.first("all_n_0").alias("train_rows"), F.first("all_n_1").alias("test_rows"),
        (F.first("sum_n_0") / F.nullif(F.first("all_n_0"), F.lit(0))).alias("train_mean"),
        (F.first("sum_n_1") / F.nullif(F.first("all_n_1"), F.lit(0))).alias("test_mean"),
        F.max("gap").alias("max_gap"),
    )
    names = train.sparkSession.range(1).select(F.explode(F.array(*map(F.lit, columns))).alias("feature"))
    return names.join(found, "feature", "left").na.fill(0, ["train_rows", "test_rows"])
