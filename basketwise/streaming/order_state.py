"""State kept per order: the lines that have arrived, each with the time of the batch that brought it.

An order has few lines, so a stream holds far fewer keys than lines.  The batch times tell
what an order's lines said before the current batch, so a changed order shows what it adds and
what it takes back without another look at earlier output.  A line that arrives again in a
later batch takes one more place in its order's state.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from basketwise.session import ROCKSDB_PROVIDER

STATE_STORE = {
    "spark.sql.streaming.stateStore.providerClass": ROCKSDB_PROVIDER,
    "spark.sql.streaming.stateStore.rocksdb.boundedMemoryUsage": "true",
}


def changed_orders(lines: DataFrame, *values: Column | str) -> DataFrame:
    """Per order with new rows in a batch: ``order_id``, all its ``lines`` (``values`` and ``at``) and the batch time ``now``."""
    arrived = lines.select("order_id", *values, F.current_timestamp().alias("at"))
    names = [name for name in arrived.columns if name != "order_id"]
    orders = arrived.groupBy("order_id").agg(F.collect_set(F.struct(*names)).alias("lines"))
    return orders.withColumn("now", F.current_timestamp())


@contextmanager
def state_on_disk(spark: SparkSession) -> Iterator[None]:
    """Streams started inside keep their state in RocksDB, on local disk with bounded memory, not on the heap."""
    before = {key: spark.conf.get(key, None) for key in STATE_STORE}
    for key, value in STATE_STORE.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in before.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)
