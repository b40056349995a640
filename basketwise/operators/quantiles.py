"""Exact quantiles with linear interpolation, computed without a single-task sort.

The q-quantile of n sorted values x0..x(n-1) is taken at position
q*(n-1): x[floor] + (x[ceil] - x[floor]) * frac.  Spark's exact ``percentile``
aggregate keeps every distinct value of a group in one task, which does not
hold up for high-cardinality columns at scale.  Instead:

1. one pass counts each column's values and draws approximate bucket
   boundaries (``percentile_approx``), about a million rows per bucket; the
   summary is at most a few ten thousand numbers per column;
2. ``Bucketizer`` (a binary search on the JVM) tags every value with its
   bucket, each holding about n / buckets rows; one pass counts rows per
   bucket and a running sum over those few counts gives each bucket's first
   rank;
3. the ranks needed (floor and ceil of each position) are located in their
   buckets, and only those buckets are read again, as value counts, to find
   the exact order statistics.
"""

from __future__ import annotations

from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# Rows per bucket to aim for, and the least number of buckets: the last step
# orders the distinct values of a few buckets inside one task each, so a
# bucket must stay small however large the table is.
ROWS_PER_BUCKET = 1_000_000
MIN_BUCKETS = 200


def bucket_count(rows: int) -> int:
    """Buckets for a column of ``rows`` values: about a million rows each."""
    return int(max(MIN_BUCKETS, -(-rows // ROWS_PER_BUCKET)))


def exact_quantiles(
    df: DataFrame, columns: list[str], qs: list[float], buckets: int | None = None
) -> DataFrame:
    """One row per (column_name, q): the exact interpolated quantile of its non-null values."""
    spark = df.sparkSession
    num = df.select(*[F.col(c).cast("double").alias(c) for c in columns])
    if buckets is None:
        buckets = bucket_count(df.count())
    fractions = [i / buckets for i in range(1, buckets)]
    summary = num.agg(
        *[F.count(c).alias(f"n{i}") for i, c in enumerate(columns)],
        *[
            F.percentile_approx(c, fractions, 4 * buckets).alias(f"b{i}")
            for i, c in enumerate(columns)
        ],
    ).first()
    counts = {c: summary[f"n{i}"] for i, c in enumerate(columns)}
    splits = []
    for i, _ in enumerate(columns):
        inner = sorted({b for b in (summary[f"b{i}"] or []) if b is not None}) or [0.0]
        splits.append([float("-inf"), *inner, float("inf")])
    tagged = Bucketizer(
        splitsArray=splits,
        inputCols=list(columns),
        outputCols=[f"{c}__bucket" for c in columns],
        handleInvalid="keep",
    ).transform(num.na.fill(float("nan")))
    long = tagged.select(
        F.explode(
            F.array(
                *[
                    F.struct(
                        F.lit(c).alias("column_name"),
                        F.col(c).alias("value"),
                        F.col(f"{c}__bucket").cast("int").alias("bucket"),
                    )
                    for c in columns
                ]
            )
        ).alias("kv")
    ).select("kv.*").filter(~F.isnan("value"))

    per_bucket = long.groupBy("column_name", "bucket").agg(F.count(F.lit(1)).alias("rows"))
    running = Window.partitionBy("column_name").orderBy("bucket")
    starts = per_bucket.withColumn("first_rank", F.sum("rows").over(running) - F.col("rows"))

    wanted = spark.createDataFrame(
        [(c, float(q), counts[c]) for c in columns for q in qs if counts[c]],
        "column_name string, q double, n long",
    )
    wanted = (
        wanted.withColumn("pos", F.col("q") * (F.col("n") - 1))
        .withColumn("lo", F.floor("pos").cast("long"))
        .withColumn("hi", F.ceil("pos").cast("long"))
        .withColumn("frac", F.col("pos") - F.col("lo"))
    )
    ranks = (
        wanted.select("column_name", F.col("lo").alias("rank"))
        .unionByName(wanted.select("column_name", F.col("hi").alias("rank")))
        .distinct()
    )
    located = (
        ranks.join(starts, "column_name")
        .filter(
            (F.col("rank") >= F.col("first_rank"))
            & (F.col("rank") < F.col("first_rank") + F.col("rows"))
        )
        .select("column_name", "bucket", "rank", (F.col("rank") - F.col("first_rank")).alias("local"))
    )
    # At most 2 * len(qs) buckets per column are read again.
    target = F.broadcast(located.select("column_name", "bucket").distinct())
    in_bucket = (
        long.join(target, ["column_name", "bucket"])
        .groupBy("column_name", "bucket", "value")
        .agg(F.count(F.lit(1)).alias("cnt"))
        .withColumn(
            "upto",
            F.sum("cnt").over(Window.partitionBy("column_name", "bucket").orderBy("value")),
        )
    )
    picked = (
        in_bucket.join(F.broadcast(located), ["column_name", "bucket"])
        .filter((F.col("local") < F.col("upto")) & (F.col("local") >= F.col("upto") - F.col("cnt")))
        .select("column_name", "rank", "value")
    )
    lo = picked.select("column_name", F.col("rank").alias("lo"), F.col("value").alias("v_lo"))
    hi = picked.select("column_name", F.col("rank").alias("hi"), F.col("value").alias("v_hi"))
    return (
        wanted.join(lo, ["column_name", "lo"])
        .join(hi, ["column_name", "hi"])
        .select(
            "column_name",
            "q",
            (F.col("v_lo") + (F.col("v_hi") - F.col("v_lo")) * F.col("frac")).alias("value"),
        )
    )
