"""Feature scaling by column statistics.

Statistics come from one aggregation pass and form a single row, which is
attached to every input row by a broadcast cross join (one row is a proven
size bound).  Nulls stay null and are skipped by the statistics.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def population_stats(df: DataFrame, columns: list[str]) -> DataFrame:
    """One row: mean and population standard deviation of each column."""
    return df.agg(
        *[F.avg(F.col(c).cast("double")).alias(f"{c}__mean") for c in columns],
        *[F.stddev_pop(F.col(c).cast("double")).alias(f"{c}__sd") for c in columns],
    )


def standardize(
    df: DataFrame, columns: list[str], stats: DataFrame | None = None, keep: list[str] = ()
) -> DataFrame:
    """z = (x - mean) / sd with population statistics; sd 0 gives z = 0.

    ``stats`` (from :func:`population_stats`) defaults to the frame's own, so
    each frame is standardised by itself; pass the training frame's row to
    scale another frame consistently.
    """
    stats = population_stats(df, columns) if stats is None else stats
    joined = df.crossJoin(F.broadcast(stats))

    def z(c: str) -> F.Column:
        x, mean, sd = F.col(c).cast("double"), F.col(f"{c}__mean"), F.col(f"{c}__sd")
        return F.when(x.isNull(), F.lit(None).cast("double")).when(sd == 0, F.lit(0.0)).otherwise(
            (x - mean) / sd
        ).alias(c)

    return joined.select(*keep, *[z(c) for c in columns])


def minmax_scale(df: DataFrame, columns: list[str], keep: list[str] = ()) -> DataFrame:
    """s = (x - min) / (max - min); max = min gives 0; nulls stay null."""
    stats = df.agg(
        *[F.min(F.col(c).cast("double")).alias(f"{c}__min") for c in columns],
        *[F.max(F.col(c).cast("double")).alias(f"{c}__max") for c in columns],
    )
    joined = df.crossJoin(F.broadcast(stats))

    def s(c: str) -> F.Column:
        x, lo, hi = F.col(c).cast("double"), F.col(f"{c}__min"), F.col(f"{c}__max")
        return F.when(x.isNull(), F.lit(None).cast("double")).when(hi == lo, F.lit(0.0)).otherwise(
            (x - lo) / (hi - lo)
        ).alias(c)

    return joined.select(*keep, *[s(c) for c in columns])
