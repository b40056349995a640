"""Streaming ingest of the orders feed.

Rows are normalised (eval_set trimmed and lower-cased, unknown values left
out) and de-duplicated by order_id across all batches: the stream keeps the
ids it has taken in its state store, with no watermark, because late rows
are accepted whenever they arrive.  The parquet sink commits each batch to
its own log, so a restart from the checkpoint neither loses nor repeats
rows.  At scale the state holds one key per order; use the RocksDB state
store provider so it lives on local disk rather than executor memory.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from basketwise.functions.text import is_known_eval_set, normalised_eval_set
from basketwise.sources.clean import ORDER_COLUMNS
from basketwise.sources.schemas import ORDERS


def clean_order_stream(raw: DataFrame) -> DataFrame:
    """Normalised, valid, de-duplicated orders of a streaming (or static) DataFrame."""
    return (
        raw.withColumn("eval_set", normalised_eval_set("eval_set"))
        .filter(is_known_eval_set("eval_set"))
        .dropDuplicates(["order_id"])
        .select(*ORDER_COLUMNS)
    )


def run_order_ingest(
    spark: SparkSession,
    source: str,
    output: str,
    checkpoint: str,
    files_per_batch: int | None = None,
    pattern: str | None = None,
) -> None:
    """Process every parquet file now in folder ``source`` (matching ``pattern``) and stop; rerun to continue."""
    reader = spark.readStream.schema(ORDERS)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    if pattern:
        reader = reader.option("pathGlobFilter", pattern)
    query = (
        clean_order_stream(reader.parquet(source))
        .writeStream.format("parquet")
        .outputMode("append")
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start(output)
    )
    query.awaitTermination()
