"""Model jobs: the final reorder model and its predictions, and the
line-level comparison of five classifier families.

The final model is fitted on labelled train candidates and saved under the
workspace; jobs that need a fitted model (importance, the predicted
submission) reuse the newest saved model of the same data set and train one
only when none exists.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from contextlib import contextmanager
from functools import cached_property, reduce

from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basketwise.operators import candidates, decision, metrics, models, scaling
from basketwise.operators.boosting import BoostedTrees, feature_array, fit_on_each, with_probability
from basketwise.operators.candidates import LINE_FEATURES, MODEL_FEATURES
from basketwise.operators.forests import impurity_shares
from basketwise.plans.context import BasketData
from basketwise.plans.decision_jobs import write_submission_with_report
from basketwise.sources.sinks import materialize
from basketwise.sources.workspace import exists, list_dirs, new_run_dir, run_stamp, shared_dir


def _model_home(spark: SparkSession, data_dir: str) -> str:
    tag = hashlib.sha1(data_dir.rstrip("/").encode()).hexdigest()[:10]
    return shared_dir(spark, f"models/reorder-{tag}")


def training_set(d: BasketData) -> tuple[DataFrame, str]:
    """The labelled train candidates, written once, and a fingerprint of their rows."""
    train = materialize(candidates.train_candidates(d.features, d.orders, d.train), "reorder-training-set")
    row = F.xxhash64(*sorted(train.columns)).cast("decimal(38,0)")
    n, total = train.agg(F.count(F.lit(1)), F.sum(row)).first()
    return train, hashlib.sha1(f"{n} {total}".encode()).hexdigest()[:16]


def in_fixed_layout(df: DataFrame, keys: list[str], rows_per_part: int = 500_000) -> DataFrame:
    """``df`` in a number of parts that depends on its rows alone, each sorted by ``keys``.

    Tree learners sample rows part by part; with a fixed layout a seed gives the same
    model under any session settings.
    """
    parts = max(8, -(-df.count() // rows_per_part))
    return df.repartition(parts, *keys).sortWithinPartitions(*keys)


def fit_on_candidates(train: DataFrame, features: tuple[str, ...] = tuple(MODEL_FEATURES)) -> BoostedTrees:
    """The final model, fitted on labelled candidate rows; nulls stay missing."""
    return fit_on_each_candidates([train], features)[0]


def fit_on_each_candidates(trains: list[DataFrame], features: tuple[str, ...] = tuple(MODEL_FEATURES)) -> list[BoostedTrees]:
    """The final model of each set of labelled candidate rows, all fitted in the same passes."""
    keys = ["user_id", "product_id"]

    def frames() -> Iterator[DataFrame]:
        for train in trains:
            scaled = scaling.standardize(train, list(features), keep=[*keys, "reordered"])
            rows = scaled.select(*keys, feature_array(list(features)).alias("features"), F.col("reordered").alias("label"))
            fit = in_fixed_layout(rows, keys).cache()
            try:
                yield fit
            finally:
                fit.unpersist()

    return [fitted for fitted, in fit_on_each(frames(), [models.FINAL_MODEL], models.SEED, sample_by=tuple(keys))]


def train_reorder_model(d: BasketData, train: DataFrame | None = None, fingerprint: str = "") -> tuple[BoostedTrees, str]:
    """Fit the final model on labelled train candidates and save it; returns (model, path)."""
    if train is None:
        train, fingerprint = training_set(d)
    model = fit_on_candidates(train)
    return model, model.save(d.spark, f"{_model_home(d.spark, d.data_dir)}/{fingerprint}/{run_stamp()}")


def saved_reorder_model(d: BasketData, train: DataFrame | None = None, fingerprint: str = "") -> tuple[BoostedTrees, str]:
    """The newest model fitted on exactly these training rows, trained now if there is none."""
    spark = d.spark
    if train is None:
        train, fingerprint = training_set(d)
    home = f"{_model_home(spark, d.data_dir)}/{fingerprint}"
    for stamp in reversed(list_dirs(spark, home)):
        path = f"{home}/{stamp}"
        if exists(spark, f"{path}/_SUCCESS"):
            return BoostedTrees.load(spark, path), path
    return train_reorder_model(d, train, fingerprint)


def model_scores(
    model: BoostedTrees, rows: DataFrame, label: str | None = None, features: tuple[str, ...] = tuple(MODEL_FEATURES)
) -> DataFrame:
    """order_id, user_id, product_id and probability ``p`` of candidate rows, with ``label`` where one is named.

    ``features`` are those that the model was fitted on.
    """
    keys = ["order_id", "user_id", "product_id"]
    scaled = scaling.standardize(rows, list(features), keep=[*keys, *([label] if label else [])])
    out = [*keys, *([F.col(label).cast("double").alias("label")] if label else []), "p"]
    return with_probability(scaled, model, feature_array(list(features))).select(*out)


def _scores(d: BasketData, model) -> DataFrame:
    return model_scores(model, candidates.scoring_candidates(d.features, d.orders))


def reorder_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit and save the final model; the reorder probability of every test candidate."""
    d = BasketData(spark, data_dir)
    model, _ = train_reorder_model(d)
    return _scores(d, model)


def predicted_submission(spark: SparkSession, data_dir: str) -> DataFrame:
    """Model scores -> expected-F1 basket per test order -> submission CSV (returned as written)."""
    d = BasketData(spark, data_dir)
    model, _ = saved_reorder_model(d)
    baskets = decision.choose_baskets(_scores(d, model)).select("order_id", "products")
    return write_submission_with_report(spark, d, baskets, "predicted_submission")


def split_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """The thirteen features of the final model ranked by the number of splits using them."""
    _, path = saved_reorder_model(BasketData(spark, data_dir))
    return models.split_counts(spark, path, list(MODEL_FEATURES))


# ---------------------------------------------------------------------------
# Line-level comparison


class LineLevelData:
    """Assembled fit (prior lines) and evaluation (train lines) frames, raw and standardised.

    Each is made and cached when first used, so a search does not hold frames that it never reads.
    """

    def __init__(self, spark: SparkSession, data_dir: str):
        d = BasketData(spark, data_dir)
        orders = d.orders.withColumn(
            "days_since_prior_order", F.coalesce("days_since_prior_order", F.lit(0.0)).cast("float")
        ).select("order_id", "user_id", *candidates.ORDER_FEATURES)
        cols = [*LINE_FEATURES, "reordered"]

        def frame(lines: DataFrame) -> DataFrame:
            return lines.join(orders, "order_id", "left").select(*cols).dropna(subset=cols)

        self.lines = {"fit": frame(d.prior), "eval": frame(d.train)}
        self.held: list[DataFrame] = []

    def _assembled(self, part: str, standardised: bool) -> DataFrame:
        feats, rows = list(LINE_FEATURES), self.lines[part]
        if standardised:
            rows = scaling.standardize(rows, feats, keep=["reordered"])
        self.held.append(models.assemble(rows, feats, "reordered").cache())
        return self.held[-1]

    @cached_property
    def fit_raw(self) -> DataFrame:
        return self._assembled("fit", False)

    @cached_property
    def eval_raw(self) -> DataFrame:
        return self._assembled("eval", False)

    @cached_property
    def fit_std(self) -> DataFrame:
        return self._assembled("fit", True)

    @cached_property
    def eval_std(self) -> DataFrame:
        return self._assembled("eval", True)

    @cached_property
    def n_fit(self) -> int:
        return self.fit_std.count()

    def release(self) -> None:
        for df in self.held:
            df.unpersist()


@contextmanager
def line_level_data(spark: SparkSession, data_dir: str):
    data = LineLevelData(spark, data_dir)
    try:
        yield data
    finally:
        data.release()


SEARCH_SCHEMA = "f1 double, accuracy double, is_best boolean"
GRID_SCHEMA = (
    "grid_index int, num_trees int, learning_rate double, max_depth int, l1 double, "
    "f1 double, accuracy double, is_best boolean"
)


def search_logistic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Logistic regression per iteration limit: F1 and accuracy on the train lines."""
    with line_level_data(spark, data_dir) as data:
        res = models.logistic_search(data.fit_std, data.eval_std, data.n_fit)
    return models.results_frame(spark, res, f"max_iter int, {SEARCH_SCHEMA}")


def search_decision_tree(spark: SparkSession, data_dir: str) -> DataFrame:
    """Gini decision tree per depth 3..6: F1 and accuracy on the train lines."""
    with line_level_data(spark, data_dir) as data:
        res = models.tree_search(data.fit_raw, data.eval_raw)
    return models.results_frame(spark, res, f"max_depth int, {SEARCH_SCHEMA}")


def search_random_forest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Depth-6 random forests of 10/40/70/100 trees: F1 and accuracy on the train lines."""
    with line_level_data(spark, data_dir) as data:
        res = models.forest_search(data.fit_raw, data.eval_raw)
    return models.results_frame(spark, res, f"num_trees int, {SEARCH_SCHEMA}")


def _save(spark: SparkSession, family: str, model) -> None:
    path = new_run_dir(spark, f"models/line-level-{family}")
    if isinstance(model, BoostedTrees):
        model.save(spark, path)
    else:
        model.write().save(path)


def grid_boosted_a(spark: SparkSession, data_dir: str) -> DataFrame:
    """72-point boosted-tree grid (first family), scored on the train lines; best setting refitted."""
    with line_level_data(spark, data_dir) as data:
        res = models.boosted_grid(data.fit_std, data.eval_std)
        best = models.best(res).setting
        learner = models.boosted_model(best["num_trees"], best["learning_rate"], best["max_depth"])
        _save(spark, "boosted_a", learner.fit(data.fit_std))
    return models.results_frame(spark, res, GRID_SCHEMA, index_name="grid_index")


def grid_boosted_b(spark: SparkSession, data_dir: str) -> DataFrame:
    """72-point grid of trees grown leaf by leaf with an L1 penalty, scored on the train lines."""
    with line_level_data(spark, data_dir) as data:
        res = models.leaf_wise_grid(data.fit_std, data.eval_std)
    return models.results_frame(spark, res, GRID_SCHEMA, index_name="grid_index")


def logistic_coefficients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Coefficients of the best logistic regression, ranked by signed value."""
    with line_level_data(spark, data_dir) as data:
        res = models.logistic_search(data.fit_std, data.eval_std, data.n_fit)
    model = models.best(res).model
    values = list(zip(LINE_FEATURES, (float(c) for c in model.coefficients)))
    return models.ranked(spark, values, "coefficient")


def impurity_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impurity importance of each line-level feature for the best tree and the best forest."""
    with line_level_data(spark, data_dir) as data:
        tree = models.best(models.tree_search(data.fit_raw, data.eval_raw)).model
        forest = models.best(models.forest_search(data.fit_raw, data.eval_raw)).model
    out = None
    for family, model in (("decision_tree", tree), ("random_forest", forest)):
        imp = impurity_shares(model, len(LINE_FEATURES))
        values = [(f, float(imp[i])) for i, f in enumerate(LINE_FEATURES)]
        part = models.ranked(spark, values, "importance").select(
            F.lit(family).alias("model_family"), "feature", "importance", "rank"
        )
        out = part if out is None else out.unionByName(part)
    return out


def line_level_model_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Best setting, F1 and accuracy of each of the five classifier families."""
    with line_level_data(spark, data_dir) as data:
        searches = {
            "logistic_regression": models.logistic_search(data.fit_std, data.eval_std, data.n_fit),
            "decision_tree": models.tree_search(data.fit_raw, data.eval_raw),
            "random_forest": models.forest_search(data.fit_raw, data.eval_raw),
            "boosted_a": models.boosted_grid(data.fit_std, data.eval_std),
            "boosted_b": models.leaf_wise_grid(data.fit_std, data.eval_std),
        }
    rows = []
    for family, res in searches.items():
        best = models.best(res)
        setting = ", ".join(f"{k}={v}" for k, v in best.setting.items())
        rows.append((family, setting, best.f1, best.accuracy))
    return spark.createDataFrame(rows, "model_family string, best_setting string, f1 double, accuracy double")


def comparison_class_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save the compared classifiers at their chosen settings; precision, recall and F1 per class.

    The boosted trees run five rounds at rate 0.1 and depth 6; the others are their searches' winners.
    """
    with line_level_data(spark, data_dir) as data:
        raw, std = (data.fit_raw, data.eval_raw), (data.fit_std, data.eval_std)
        chosen = {
            "logistic_regression": (models.best(models.logistic_search(*std, data.n_fit)).model, std),
            "decision_tree": (models.best(models.tree_search(*raw)).model, raw),
            "random_forest": (models.best(models.forest_search(*raw)).model, raw),
            "boosted_a": (models.boosted_model(5, 0.1, 6).fit(data.fit_std), std),
        }
        reports = []
        for family, (model, (_, evaluation)) in chosen.items():
            _save(spark, family, model)
            report = metrics.class_report(metrics.confusion_counts(models.predictions(model, evaluation)))
            reports.append(report.select(F.lit(family).alias("model_family"), "*"))
        return materialize(reduce(DataFrame.unionByName, reports), "comparison-class-reports")


def reorder_model_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Area under the ROC curve of the saved final model on its labelled training rows."""
    d = BasketData(spark, data_dir)
    train, fingerprint = training_set(d)
    model, path = saved_reorder_model(d, train, fingerprint)
    scored = materialize(model_scores(model, train, "reordered").select("label", "p"), "reorder-training-scores")
    auc = BinaryClassificationEvaluator(rawPredictionCol="p", metricName="areaUnderROC").evaluate(scored)
    rows = scored.count()
    return spark.createDataFrame([(path, rows, float(auc))], "model_path string, rows bigint, auc double")
