"""Per-order basket choice by maximal expected F1, and its evaluation.

Scores arrive one row per (order, candidate).  A single aggregation per order
gathers them into sorted arrays; everything after that -- the probability
that nothing is reordered, the expected-F1 table, the choice of k and the
basket string -- is row-local array arithmetic on that one row, so the whole
decision step costs one shuffle by order_id.  A group is one order's
candidates, bounded by the products the customer bought before.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketwise.functions.expected_f1 import basket_string, best_choice, expected_f1_arrays
from basketwise.functions.scoring import f1_from_counts, fbeta_from_counts


def mean_scores(scores: DataFrame) -> DataFrame:
    """Mean score per (order_id, product_id) with the number of rows averaged."""
    return scores.groupBy("order_id", "product_id").agg(
        F.avg("p").alias("p"), F.count(F.lit(1)).alias("n_scores")
    )


def decision_partitions(spark) -> int:
    """Partitions for the per-order decision step.

    The step is CPU-bound (O(n^2) per order) on little data, so partitions
    sized by bytes would pack it onto a few cores; it gets at least four
    tasks per core, or the configured shuffle partitions when that is more.
    """
    configured = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return max(configured, 4 * spark.sparkContext.defaultParallelism)


def candidate_lists(scores: DataFrame, chance: str = "p") -> DataFrame:
    """One row per order: product_ids and probs sorted by p desc, then product_id asc.

    ``probs`` holds the column ``chance``, which must not fall where p rises.

    Scores are hash-partitioned by order_id into :func:`decision_partitions`
    partitions; the per-order aggregation reuses that partitioning, so this is
    the step's only shuffle, and the expected-F1 work downstream spreads over
    every core.
    """
    ranked = F.array_sort(F.collect_list(F.struct((-F.col("p")).alias("neg_p"), "product_id", F.col(chance).alias("chance"))))
    return (
        scores.repartition(decision_partitions(scores.sparkSession), "order_id")
        .groupBy("order_id")
        .agg(ranked.alias("c"))
        .select(
            "order_id",
            F.transform("c", lambda x: x["product_id"]).alias("product_ids"),
            F.transform("c", lambda x: x["chance"]).alias("probs"),
            F.size("c").alias("n_candidates"),
        )
    )


def probability_no_reorder(scores: DataFrame) -> DataFrame:
    """Per order: product of (1 - p) over its candidates, and the candidate count."""
    return scores.groupBy("order_id").agg(
        F.product(1 - F.col("p")).alias("p_none"),
        F.count(F.lit(1)).cast("int").alias("n_candidates"),
    )


def with_expectations(lists: DataFrame) -> DataFrame:
    """Candidate lists with ``e0``/``e1`` arrays (index = basket size) and the winner."""
    exp = lists.withColumn("e", expected_f1_arrays(F.col("probs"))).select(
        "*", F.col("e.e0").alias("e0"), F.col("e.e1").alias("e1")
    ).drop("e")
    return exp.withColumn("best", best_choice(F.col("e0"), F.col("e1")))


def expected_f1_table(lists: DataFrame) -> DataFrame:
    """One row per (order_id, with_none, k) with the expected F1."""
    exp = with_expectations(lists)
    cells = exp.select("order_id", F.posexplode(F.arrays_zip("e0", "e1")).alias("k", "v"))
    both = F.array(
        F.struct(F.lit(True).alias("with_none"), F.col("v.e0").alias("expected_f1")),
        F.struct(F.lit(False).alias("with_none"), F.col("v.e1").alias("expected_f1")),
    )
    return cells.select("order_id", F.col("k").cast("int").alias("k"), F.inline(both)).select(
        "order_id", "with_none", "k", "expected_f1"
    )


def best_basket_size(lists: DataFrame) -> DataFrame:
    """Per order: the winning k, its None choice and the rounded expected F1."""
    return with_expectations(lists).select(
        "order_id",
        F.col("best.k").cast("int").alias("k"),
        F.col("best.with_none").alias("with_none"),
        F.col("best.expected_f1").alias("expected_f1"),
    )


def choose_baskets(scores: DataFrame, chance: str = "p") -> DataFrame:
    """Per order with candidates: the chosen basket as ``products`` and as an id array.

    ``with_none`` tells whether the winning choice includes the token None, ``expected_f1``
    what it is worth.  Candidates rank by p and count with their ``chance``.
    """
    chosen = with_expectations(candidate_lists(scores, chance))
    k = F.col("best.k")
    return chosen.select(
        "order_id",
        basket_string(F.col("product_ids"), k).alias("products"),
        F.slice("product_ids", 1, F.greatest(k, F.lit(1))).alias("_ids"),
        k.alias("k"),
        F.col("best.with_none").alias("with_none"),
        F.col("best.expected_f1").alias("expected_f1"),
    ).select(
        "order_id",
        "products",
        "with_none",
        "expected_f1",
        F.when(F.col("k") == 0, F.array().cast("array<bigint>")).otherwise(F.col("_ids")).alias("basket"),
    )


def submission_completeness(test_order_ids: DataFrame, submission: DataFrame) -> DataFrame:
    """One row: test orders, submitted rows, and missing / extra / repeated order ids."""
    per_order = submission.groupBy("order_id").agg(F.count(F.lit(1)).alias("rows"))
    t = test_order_ids.select("order_id").distinct().withColumn("is_test", F.lit(True))
    j = per_order.join(t, "order_id", "full")
    return j.agg(
        F.count_if(F.col("is_test").isNotNull()).alias("test_orders"),
        F.coalesce(F.sum("rows"), F.lit(0)).cast("long").alias("submitted"),
        F.count_if(F.col("is_test").isNotNull() & F.col("rows").isNull()).alias("missing"),
        F.coalesce(F.sum(F.when(F.col("is_test").isNull(), F.col("rows"))), F.lit(0))
        .cast("long")
        .alias("extra"),
        F.coalesce(F.sum(F.when(F.col("rows") > 1, F.col("rows") - 1)), F.lit(0))
        .cast("long")
        .alias("repeated"),
    )


def missing_orders(test_order_ids: DataFrame, submission: DataFrame) -> DataFrame:
    """Test orders without a submission row."""
    return test_order_ids.select("order_id").distinct().join(
        submission.select("order_id"), "order_id", "left_anti"
    )


def basket_counts(baskets: DataFrame, truth: DataFrame) -> DataFrame:
    """Per order: tp, fp, fn of the predicted against the true token sets.

    ``baskets``: (order_id, basket array<bigint>) -- an empty basket stands for
    the token None; orders absent from ``baskets`` also predict None.
    ``truth``: (order_id, truth array<bigint>) for every evaluated order,
    empty when nothing was reordered (the truth is then the token None).
    Token sets are compared as arrays on one row per order.
    """
    def as_tokens(c):
        return F.when(F.size(c) == 0, F.array(F.lit("None"))).otherwise(
            F.transform(c, lambda x: x.cast("string"))
        )

    j = truth.join(baskets.select("order_id", "basket"), "order_id", "left")
    pred = as_tokens(F.coalesce(F.col("basket"), F.array().cast("array<bigint>")))
    true = as_tokens(F.col("truth"))
    tp = F.size(F.array_intersect(pred, true))
    return j.select(
        "order_id",
        tp.cast("int").alias("tp"),
        (F.size(F.array_distinct(pred)) - tp).cast("int").alias("fp"),
        (F.size(F.array_distinct(true)) - tp).cast("int").alias("fn"),
    )


def basket_f1(counts: DataFrame) -> DataFrame:
    """Per order F1 of the counts."""
    return counts.withColumn("f1", f1_from_counts(F.col("tp"), F.col("fp"), F.col("fn")))


def basket_fbeta(counts: DataFrame, beta: float = 1.0) -> DataFrame:
    """Per order F-beta of the counts."""
    if beta <= 0:
        raise ValueError("beta must be positive")
    return counts.select(
        "order_id",
        F.lit(float(beta)).alias("beta"),
        fbeta_from_counts(F.col("tp"), F.col("fp"), F.col("fn"), beta).alias("fbeta"),
    )


def mean_f1(per_order: DataFrame) -> DataFrame:
    """One row: number of orders and their mean F1."""
    return per_order.agg(F.count(F.lit(1)).alias("orders"), F.avg("f1").alias("mean_f1"))
