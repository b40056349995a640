"""Groups of rows with similar profiles, by k-means on exact sums.

Profiles are arrays of whole numbers (shares times ``UNIT``).  Sums of whole numbers do not
depend on their order, so a seed gives the same groups on any cluster.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from basketwise.sources.sinks import materialize

UNIT = 10**9
STARTING_SAMPLE = 5_000  # distinct profiles from which the first centres are drawn
MOVING_SHARE = 0.002  # groups are final once fewer rows than this lie nearer to another mean


def _distances(profiles: pd.Series, centres: np.ndarray) -> np.ndarray:
    rows = np.stack(profiles.to_numpy()).astype(np.float64)
    return np.stack([np.square(rows - c).sum(axis=1) for c in centres], axis=1)


def nearest(profile: str, centres: np.ndarray) -> Column:
    """Struct (segment, distance): the first of the nearest ``centres`` and the distance to it, in units of 1."""

    @F.pandas_udf("segment int, distance double")
    def find(profiles: pd.Series) -> pd.DataFrame:
        squares = _distances(profiles, centres)
        return pd.DataFrame({"segment": squares.argmin(axis=1), "distance": np.sqrt(squares.min(axis=1)) / UNIT})

    return find(F.col(profile))


def starting_centres(profiles: DataFrame, k: int, seed: int) -> np.ndarray:
    """``k`` different profiles far apart, or all if there are fewer, drawn from a bounded sample."""
    order = F.xxhash64("profile", F.lit(seed))
    sample = profiles.select("profile").distinct().orderBy(order, "profile").limit(max(STARTING_SAMPLE, k)).collect()
    rows = np.array([r.profile for r in sample], dtype=np.float64)
    if len(rows) <= k:
        return rows
    rng = np.random.default_rng(seed)
    chosen = [int(rng.integers(len(rows)))]
    gap = np.square(rows - rows[chosen[0]]).sum(axis=1)
    while len(chosen) < k:
        chosen.append(int(rng.choice(len(rows), p=gap / gap.sum())))
        gap = np.minimum(gap, np.square(rows - rows[chosen[-1]]).sum(axis=1))
    return rows[chosen]


def settled_centres(profiles: DataFrame, k: int, seed: int) -> np.ndarray:
    """Centres whose groups (every row belongs to its nearest centre) hardly change any more.

    Every pass reads all ``profiles`` and returns one row per group.  A group that runs empty
    starts again at the profile farthest from its centre.
    """
    centres = previous = starting_centres(profiles, k, seed)
    previous_whole = False
    while len(centres):
        placed = profiles.select("profile", nearest("profile", centres).alias("now"), nearest("profile", previous).alias("before"))
        groups = placed.groupBy("now.segment").agg(
            F.count(F.lit(1)).alias("n"),
            F.count_if(F.col("now.segment") != F.col("before.segment")).alias("moved"),
            F.max(F.struct("now.distance", "profile")).alias("farthest"),
            F.array(*(F.sum(F.col("profile")[i]) for i in range(centres.shape[1]))).alias("sums"),
        ).collect()
        if previous_whole and sum(g.moved for g in groups) <= MOVING_SHARE * sum(g.n for g in groups):
            return previous
        means = centres.copy()
        for g in groups:
            means[g.segment] = np.array(g.sums, dtype=np.float64) / g.n
        empty = set(range(len(centres))) - {g.segment for g in groups}
        for segment, (_, profile) in zip(sorted(empty), sorted((g.farthest for g in groups), reverse=True)):
            means[segment] = profile
        previous, centres, previous_whole = centres, means, not empty
    return centres


def segmented(profiles: DataFrame, k: int = 8, seed: int = 0) -> tuple[DataFrame, DataFrame]:
    """``profiles`` with segment and distance to its mean, and the means (segment, customers, profile).

    Segments count from 1, the largest first.  There are ``k`` of them, or one per profile if
    fewer profiles differ.
    """
    profiles = materialize(profiles, "profiles")
    centres = settled_centres(profiles, k, seed)
    if not len(centres):
        empty = profiles.withColumns({"segment": F.lit(0), "distance": F.lit(0.0)})
        return empty, empty.select("segment", F.lit(0).cast("long").alias("customers"), F.array(F.lit(0.0)).alias("profile"))
    width = centres.shape[1]
    groups = profiles.groupBy(nearest("profile", centres)["segment"].alias("segment")).agg(
        F.count(F.lit(1)).alias("n"), F.array(*(F.sum(F.col("profile")[i]) for i in range(width))).alias("sums")
    ).orderBy(F.desc("n"), "segment").collect()
    means = np.array([np.array(g.sums, dtype=np.float64) / g.n for g in groups])
    number = F.create_map(*(F.lit(x) for place, g in enumerate(groups, 1) for x in (g.segment, place)))
    placed = profiles.withColumn("segment", number[nearest("profile", centres)["segment"]])

    @F.pandas_udf("double")
    def distance(rows: pd.Series, segments: pd.Series) -> pd.Series:
        gaps = np.stack(rows.to_numpy()) - means[segments.to_numpy() - 1]
        return pd.Series(np.sqrt(np.square(gaps).sum(axis=1)) / UNIT)

    saved = profiles.sparkSession.createDataFrame(
        [(place, g.n, (mean / UNIT).tolist()) for place, (g, mean) in enumerate(zip(groups, means), 1)],
        "segment int, customers long, profile array<double>",
    )
    return placed.withColumn("distance", distance("profile", "segment")), saved
