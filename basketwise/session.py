"""A SparkSession configured for the jobs of this library.

Settings that matter at scale: adaptive execution (coalescing small shuffle
partitions and splitting skewed join partitions at run time), a shuffle
partition count sized to the data, the RocksDB state store for streaming
state that grows with the number of orders, and a shared checkpoint folder
for written intermediate tables and stream checkpoints.
"""

from __future__ import annotations

from pyspark.sql import SparkSession

ROCKSDB_PROVIDER = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def session_settings(shuffle_partitions: int, checkpoint_dir: str | None = None) -> dict[str, str]:
    """The recommended settings as a plain dict (for spark-submit or a builder)."""
    settings = {
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.shuffle.partitions": str(shuffle_partitions),
        "spark.sql.streaming.stateStore.providerClass": ROCKSDB_PROVIDER,
        "spark.sql.session.timeZone": "UTC",
        "spark.sql.execution.arrow.pyspark.enabled": "true",
    }
    if checkpoint_dir:
        settings["spark.checkpoint.dir"] = checkpoint_dir
    return settings


def build_session(
    app_name: str = "basketwise",
    shuffle_partitions: int = 200,
    checkpoint_dir: str | None = None,
    master: str | None = None,
) -> SparkSession:
    """Get or create a session with :func:`session_settings` applied."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in session_settings(shuffle_partitions, checkpoint_dir).items():
        builder = builder.config(key, value)
    return builder.getOrCreate()
