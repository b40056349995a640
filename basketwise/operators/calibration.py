"""Scores turned into chances by isotonic regression on labelled rows."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.ml.regression import IsotonicRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def learnt_chances(scored: DataFrame) -> DataFrame:
    """(score, chance): the corners of the best non-decreasing function from ``p`` to ``label``.

    Rows of equal score are added up first, so the fit works on distinct scores.  Empty
    without labelled rows.
    """
    points = scored.groupBy("p").agg(F.avg("label").alias("label"), F.count(F.lit(1)).cast("double").alias("weight"))
    spark = scored.sparkSession
    if points.isEmpty():
        return spark.createDataFrame([], "score double, chance double")
    model = IsotonicRegression(featuresCol="p", labelCol="label", weightCol="weight").fit(points)
    corners = zip(model.boundaries.toArray().tolist(), model.predictions.toArray().tolist())
    return spark.createDataFrame(list(corners), "score double, chance double")


def chance_of(score: str, corners: DataFrame) -> Column:
    """The learnt chance of a score, on a straight line between corners; the score itself without any.

    The corners reach the driver: pooling leaves few of them, however many rows were read.
    """
    rows = corners.orderBy("score").collect()
    if not rows:
        return F.col(score)
    at, chances = np.array([r.score for r in rows]), np.array([r.chance for r in rows])

    @F.pandas_udf("double")
    def interpolate(scores: pd.Series) -> pd.Series:
        return pd.Series(np.interp(scores, at, chances))

    return interpolate(F.col(score))
