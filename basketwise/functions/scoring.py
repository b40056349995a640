"""Stand-in reorder probability and F-scores as column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Weights of the stand-in score: a fixed formula over the filled features
# that gives every decision outcome on real data, used where a trained model
# is not wanted (tests of the decision layer and of the metrics).
STAND_IN_BASE = 0.01
STAND_IN_RECENT = 0.25
STAND_IN_SHARE = 0.15
STAND_IN_REORDER = 0.1
STAND_IN_CAP = 0.95


def stand_in_probability() -> Column:
    """min(0.95, 0.01 + 0.25*recent share + 0.15*purchase share + 0.1*reorder ratio)."""
    score = (
        F.lit(STAND_IN_BASE)
        + STAND_IN_RECENT * F.col("times_last5_ratio")
        + STAND_IN_SHARE * F.col("uxp_total_bought") / F.col("total_orders")
        + STAND_IN_REORDER * F.coalesce(F.col("reorder_ratio"), F.lit(0.0))
    )
    return F.least(F.lit(STAND_IN_CAP), score)


def safe_ratio(num: Column, den: Column) -> Column:
    """num / den, 0 when den is 0."""
    return F.when(den == 0, F.lit(0.0)).otherwise(num.cast("double") / den)


def f1_from_counts(tp: Column, fp: Column, fn: Column) -> Column:
    """2tp / (2tp + fp + fn), 0 when undefined."""
    return safe_ratio(2 * tp, 2 * tp + fp + fn)


def fbeta_from_counts(tp: Column, fp: Column, fn: Column, beta: float) -> Column:
    """(1 + b^2) tp / ((1 + b^2) tp + fp + b^2 fn), 0 when undefined."""
    b2 = float(beta) ** 2
    return safe_ratio((1 + b2) * tp, (1 + b2) * tp + fp + b2 * fn)
