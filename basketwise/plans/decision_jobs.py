"""Decision jobs: stand-in scores, candidate lists, expected-F1 basket choice,
the submission, and its evaluation against the train targets.

The stand-in score is a fixed formula over the filled features.  It stands
where a trained model would, so that the decision layer and the metrics can
be run and checked exactly; :mod:`basketwise.plans.model_jobs` runs the same
decision step on a trained model's scores.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basketwise.functions.scoring import stand_in_probability
from basketwise.operators import calibration, candidates, decision, metrics
from basketwise.plans.context import BasketData
from basketwise.sources import sinks
from basketwise.sources.workspace import new_run_dir

# Scores above this threshold count as predicted reorders in the metrics.
SCORE_THRESHOLD = 0.1

SUBMISSION_SCHEMA = "order_id bigint, products string"


def scored_candidates(d: BasketData) -> DataFrame:
    """Train and test candidates with the stand-in probability ``p``."""
    train = candidates.train_candidates(d.features, d.orders, d.train).withColumn(
        "eval_set", F.lit("train")
    )
    test = candidates.scoring_candidates(d.features, d.orders).withColumn("eval_set", F.lit("test"))
    cols = ["order_id", "user_id", "product_id", "eval_set", stand_in_probability().alias("p")]
    return train.select(*cols).unionByName(test.select(*cols))


def _test_scores(d: BasketData) -> DataFrame:
    test = candidates.scoring_candidates(d.features, d.orders)
    return test.select("order_id", "user_id", "product_id", stand_in_probability().alias("p"))


def candidate_scores_fixed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every target-order candidate with the stand-in reorder probability."""
    return scored_candidates(BasketData(spark, data_dir))


def order_candidate_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per test order: candidates sorted by probability, ids and probabilities aligned."""
    return decision.candidate_lists(_test_scores(BasketData(spark, data_dir)))


def probability_no_reorder(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per test order: the probability that none of its candidates is reordered."""
    return decision.probability_no_reorder(_test_scores(BasketData(spark, data_dir)))


def expected_f1_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per test order and basket size: expected F1 with and without the None token."""
    lists = decision.candidate_lists(_test_scores(BasketData(spark, data_dir)))
    return decision.expected_f1_table(lists)


def best_basket_size(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per test order: the basket size and None choice of highest expected F1."""
    lists = decision.candidate_lists(_test_scores(BasketData(spark, data_dir)))
    return decision.best_basket_size(lists)


def fixed_scorer_baskets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per test order with candidates: the chosen basket (lazy, nothing written)."""
    return decision.choose_baskets(_test_scores(BasketData(spark, data_dir)))


def fixed_scorer_submission(spark: SparkSession, data_dir: str) -> DataFrame:
    """Choose each test order's basket from stand-in scores and write the submission.

    Writes ``order_id,products`` CSV (with header) and, beside it, the test
    orders that got no row; returns the submission as written.
    """
    d = BasketData(spark, data_dir)
    sub = decision.choose_baskets(_test_scores(d)).select("order_id", "products")
    return write_submission_with_report(spark, d, sub, "fixed_scorer_submission")


def calibrated_submission(spark: SparkSession, data_dir: str) -> DataFrame:
    """Baskets of the test orders from chances that the train orders confirm.

    The stand-in scores only rank candidates; how often a candidate of some score is really
    reordered is learnt from the train orders and saved as ``chances``.  Writes the submission
    like :func:`fixed_scorer_submission` and returns it with its expected F1.
    """
    d = BasketData(spark, data_dir)
    p = F.round(stand_in_probability(), 12).alias("p")
    train = candidates.train_candidates(d.features, d.orders, d.train).select(p, F.col("reordered").alias("label"))
    chances = sinks.materialize(calibration.learnt_chances(train), "chances")
    test = candidates.scoring_candidates(d.features, d.orders).select("order_id", "product_id", p)
    scored = test.withColumn("chance", calibration.chance_of("p", chances))
    baskets = sinks.materialize(
        decision.choose_baskets(scored, "chance").select("order_id", "products", "expected_f1"), "calibrated-baskets"
    )
    write_submission_with_report(spark, d, baskets, "calibrated_submission")
    return baskets


def write_submission_with_report(spark: SparkSession, d: BasketData, sub: DataFrame, job: str) -> DataFrame:
    """Write a submission and the list of test orders it misses; return the submission."""
    run = new_run_dir(spark, job)
    sinks.write_submission(sub, f"{run}/submission")
    written = spark.read.schema(SUBMISSION_SCHEMA).option("header", True).csv(f"{run}/submission")
    test_orders = d.orders.filter(F.col("eval_set") == "test")
    sinks.write_parquet(decision.missing_orders(test_orders, written), f"{run}/missing_orders")
    return written


def submission_completeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test orders against the stand-in submission: missing, extra and repeated rows."""
    d = BasketData(spark, data_dir)
    sub = decision.choose_baskets(_test_scores(d)).select("order_id", "products")
    test_orders = d.orders.filter(F.col("eval_set") == "test")
    return decision.submission_completeness(test_orders, sub)


def train_truth(d: BasketData) -> DataFrame:
    """Per distinct train order: the distinct products with a line flagged reordered = 1."""
    train_orders = d.orders.filter(F.col("eval_set") == "train").select("order_id").distinct()
    reordered = (
        d.raw.train_lines.filter(F.col("reordered") == 1)
        .groupBy("order_id")
        .agg(F.collect_set("product_id").alias("_t"))
    )
    return train_orders.join(reordered, "order_id", "left").select(
        "order_id", F.coalesce("_t", F.array().cast("array<bigint>")).alias("truth")
    )


def train_baskets(d: BasketData) -> DataFrame:
    """The basket chosen from stand-in scores for every train order with candidates."""
    scores = candidates.train_candidates(d.features, d.orders, d.train).select(
        "order_id", "product_id", stand_in_probability().alias("p")
    )
    return decision.choose_baskets(scores)


def _train_counts(d: BasketData) -> DataFrame:
    return decision.basket_counts(train_baskets(d), train_truth(d))


def basket_f1_per_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per train order: tp, fp, fn and F1 of the stand-in basket against the reorders."""
    return decision.basket_f1(_train_counts(BasketData(spark, data_dir)))


def basket_fbeta_per_order(spark: SparkSession, data_dir: str, beta: float = 1.0) -> DataFrame:
    """Per train order: F-beta of the stand-in basket against the reorders."""
    return decision.basket_fbeta(_train_counts(BasketData(spark, data_dir)), beta)


def mean_basket_f1(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean per-order F1 of the stand-in baskets over all train orders."""
    return decision.mean_f1(decision.basket_f1(_train_counts(BasketData(spark, data_dir))))


def _thresholded(d: BasketData) -> DataFrame:
    train = candidates.train_candidates(d.features, d.orders, d.train)
    return train.select(
        F.col("reordered").alias("label"),
        (stand_in_probability() > SCORE_THRESHOLD).cast("int").alias("prediction"),
    )


def confusion_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Confusion counts of the thresholded stand-in score on train candidates."""
    return metrics.confusion_counts(_thresholded(BasketData(spark, data_dir)))


def binary_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accuracy, precision, recall and F1 of the thresholded stand-in score."""
    return metrics.binary_metrics(metrics.confusion_counts(_thresholded(BasketData(spark, data_dir))))


def class_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-class precision, recall, F1 and support with accuracy and averages."""
    return metrics.class_report(metrics.confusion_counts(_thresholded(BasketData(spark, data_dir))))
