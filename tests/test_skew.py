"""The spread join: same rows as a plain join, no task with most of the rows."""

from __future__ import annotations

from pyspark.sql import functions as F

from basketwise.operators.skew import join_spread


def test_spread_join_equals_a_plain_join(spark):
    rows = spark.range(60_000).select(F.col("id").alias("user"), F.when(F.col("id") % 3 == 0, 7).otherwise(F.col("id") % 900).alias("key"))
    counts = rows.groupBy("key").agg(F.count("*").alias("n"), F.max("user").alias("last")).filter("key <> 5")
    switches = ("spark.sql.autoBroadcastJoinThreshold", "spark.sql.adaptive.enabled")
    before = [spark.conf.get(s) for s in switches]
    try:
        spark.conf.set(switches[0], "-1")
        spark.conf.set(switches[1], "false")
        joined = join_spread(rows, counts, "key", "n", "user")
        sizes = [r["count"] for r in joined.groupBy(F.spark_partition_id()).count().collect()]
        found = joined.select("user", "key", "last").exceptAll(rows.join(counts.drop("n"), "key", "left").select("user", "key", "last"))
        assert found.count() == 0 and joined.count() == 60_000
        assert max(sizes) < 2 * min(sizes)
    finally:
        for switch, value in zip(switches, before):
            spark.conf.set(switch, value)
