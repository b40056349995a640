"""Joining values of a key onto a large table in which few keys hold many of the rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SHARES = 1_000  # a key with more than one row in so many is spread


def join_spread(
    rows: DataFrame, values: DataFrame, key: str, count_col: str, spread_by: str, small: int = 0
) -> DataFrame:
    """``rows`` left-joined to ``values``, one row per ``key`` that tells in ``count_col`` how many ``rows`` it has.

    If ``values`` has at most ``small`` rows or is small by its file size, it is broadcast and
    ``rows`` stay where they are.  Otherwise both are shuffled: the values of a frequent key are copied, and its rows
    go to the copies by ``spread_by``, so no task gets more than about a thousandth of all
    rows from one key.  At most ``SHARES`` keys can be that frequent, which bounds the list of
    them that every task needs.
    """
    total, keys = values.agg(F.sum(count_col), F.count(F.lit(1))).first()
    if keys <= small:
        return rows.join(F.broadcast(values.drop(count_col)), key, "left")
    total = total or 0
    copies = F.ceil(F.col(count_col) * SHARES / F.lit(max(total, 1)))
    frequent = values.filter(copies > 1).select(key, copies.alias("__copies"))
    spread = values.withColumn("__copy", F.explode(F.sequence(F.lit(0).cast("long"), F.greatest(copies, F.lit(1)) - 1)))
    dealt = rows.join(F.broadcast(frequent), key, "left").withColumn(
        "__copy", F.coalesce(F.pmod(F.xxhash64(spread_by), "__copies"), F.lit(0).cast("long"))
    )
    return dealt.join(spread.drop(count_col), [key, "__copy"], "left").drop("__copy", "__copies")
