"""Streaming per-product reorder rate, mean cart position and line count.

A product's statistics run over its distinct lines, where each (order_id,
product_id) pair counts once with the values of its row of smallest non-null
cart position.  A better row for a pair may arrive in a later batch (a late
original after its re-add), so a pair's contribution can change: the stream
keeps the lines of each order in its state (:mod:`basketwise.streaming.order_state`),
and a changed order yields deltas -- the old contribution retracted, the new one
added -- per product.

Each micro-batch then folds its deltas, summed per product, into the
product table: a small table (one row per product) written as a new
version per batch.  A replayed batch starts again from the version before
it, so replays produce the same version and never double a line.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from basketwise.sources.schemas import ORDER_LINES
from basketwise.sources.sinks import write_parquet
from basketwise.sources.workspace import exists, list_dirs, run_stamp
from basketwise.streaming.order_state import changed_orders, state_on_disk

SUMS = ["line_count", "reordered_sum", "reordered_n", "cart_sum", "cart_n"]
NULL = 2**31 - 1  # a missing value ranks behind all others
FLAGS = 2**32


def line_rank() -> Column:
    """Cart position and reordered flag in one number, which is smallest for the row of a pair that counts."""
    cart, flag = (F.coalesce(F.col(c), F.lit(NULL)).cast("long") for c in ("add_to_cart_order", "reordered"))
    return cart * FLAGS + flag


def _contribution(rank: Column) -> list[Column]:
    """What a pair with this winning row adds to each of ``SUMS``; nothing if there is none."""
    cart, flag = F.shiftright(rank, 32), rank.bitwiseAND(FLAGS - 1)
    values = [F.lit(1)]
    for value in (flag, cart):
        values += [F.when(value != NULL, value).otherwise(0), (value != NULL).cast("long")]
    return [F.when(rank.isNull(), 0).otherwise(v).cast("long") for v in values]


def product_deltas(changed: DataFrame) -> DataFrame:
    """Per-product deltas of the orders that a batch changed."""
    lines = changed.select("order_id", "now", F.inline("lines"))
    pairs = lines.groupBy("order_id", "product_id").agg(
        F.min("rank").alias("new"), F.min(F.when(F.col("at") != F.col("now"), F.col("rank"))).alias("old")
    )
    both = zip(SUMS, _contribution(F.col("new")), _contribution(F.col("old")))
    return pairs.select("product_id", *((new - old).alias(name) for name, new, old in both))


def _versions(spark: SparkSession, output: str) -> list[tuple[int, str]]:
    out = []
    for name in list_dirs(spark, output):
        if name.startswith("v="):
            version = int(name[2:])
            for attempt in reversed(list_dirs(spark, f"{output}/{name}")):
                if exists(spark, f"{output}/{name}/{attempt}/_SUCCESS"):
                    out.append((version, f"{output}/{name}/{attempt}"))
                    break
    return sorted(out)


def _previous(spark: SparkSession, output: str, before: int) -> DataFrame | None:
    older = [p for v, p in _versions(spark, output) if v < before]
    return spark.read.parquet(older[-1]) if older else None


def fold_batch(spark: SparkSession, deltas: DataFrame, batch_id: int, output: str) -> None:
    """Add one batch's deltas to the product table version before it; write version ``batch_id``."""
    sums = deltas.groupBy("product_id").agg(*[F.sum(c).alias(c) for c in SUMS])
    prev = _previous(spark, output, batch_id)
    if prev is not None:
        sums = (
            prev.unionByName(sums)
            .groupBy("product_id")
            .agg(*[F.sum(c).cast("long").alias(c) for c in SUMS])
        )
    write_parquet(sums, f"{output}/v={batch_id:012d}/{run_stamp()}")


def run_product_rates(
    spark: SparkSession,
    source: str,
    output: str,
    checkpoint: str,
    files_per_batch: int | None = None,
    pattern: str | None = None,
) -> None:
    """Process every line file now in folder ``source`` (matching ``pattern``) and stop; rerun to continue."""
    reader = spark.readStream.schema(ORDER_LINES)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    if pattern:
        reader = reader.option("pathGlobFilter", pattern)
    lines = reader.parquet(source).filter(F.col("order_id").isNotNull() & F.col("product_id").isNotNull())
    stream = (
        changed_orders(lines, "product_id", line_rank().alias("rank"))
        .writeStream.outputMode("update")
        .foreachBatch(lambda df, batch_id: fold_batch(spark, product_deltas(df), batch_id, output))
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
    )
    with state_on_disk(spark):
        query = stream.start()
    query.awaitTermination()


def current_product_rates(spark: SparkSession, output: str) -> DataFrame:
    """The product table of the last processed batch, as rates."""
    versions = _versions(spark, output)
    if not versions:
        raise FileNotFoundError(f"no processed batch under {output}")
    table = spark.read.parquet(versions[-1][1])
    return table.select(
        "product_id",
        F.col("line_count").cast("long").alias("line_count"),
        F.when(F.col("reordered_n") > 0, F.col("reordered_sum") / F.col("reordered_n")).alias("reorder_ratio"),
        F.when(F.col("cart_n") > 0, F.col("cart_sum") / F.col("cart_n")).alias("mean_add_to_cart_order"),
    )
