"""Streams over a feed split into files, with stops and restarts in between.

The feed files are cut from the small data set; later files repeat rows of
earlier ones, and one pair's re-add (a worse cart position) arrives before
its original, so the streams must retract and de-duplicate across batches.
"""

from __future__ import annotations

import os
import tempfile

from pyspark.sql import functions as F

from basketwise.operators import features
from basketwise.sources.clean import clean_orders
from basketwise.sources.readers import read_raw
from basketwise.streaming import orders as order_stream
from basketwise.streaming import product_rates


def _single_file(df, folder: str, name: str) -> str:
    """Write ``df`` as one parquet file ``folder/name``."""
    tmp = tempfile.mkdtemp(prefix="part-") + "/out"
    df.coalesce(1).write.parquet(tmp)
    (part,) = [f for f in os.listdir(tmp) if f.endswith(".parquet")]
    path = os.path.join(folder, name)
    os.rename(os.path.join(tmp, part), path)
    return path


def _split(df, folder: str, parts: int, extra=None, prefix: str = "feed") -> list[str]:
    """Write ``df`` as ``parts`` files by a hash of the row; ``extra`` rows go to the last file."""
    paths = []
    keyed = df.withColumn("_part", F.abs(F.xxhash64(*df.columns)) % parts)
    for i in range(parts):
        part = keyed.filter(F.col("_part") == i).drop("_part")
        if extra is not None and i == parts - 1:
            part = part.unionByName(extra)
        paths.append(_single_file(part, folder, f"{prefix}-{i:03d}.parquet"))
    return paths


def _rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_order_ingest_restarts(spark, sf001):
    raw = read_raw(spark, sf001)
    feed, staged = tempfile.mkdtemp(prefix="feed-"), tempfile.mkdtemp(prefix="staged-")
    out, ckpt = tempfile.mkdtemp(prefix="out-") + "/t", tempfile.mkdtemp(prefix="ck-") + "/c"
    repeats = raw.orders.limit(50)
    files = _split(raw.orders, staged, 4, extra=repeats)
    # first two files, in two batches; then a restart picks up the rest
    for f in files[:2]:
        os.rename(f, os.path.join(feed, os.path.basename(f)))
    order_stream.run_order_ingest(spark, feed, out, ckpt, files_per_batch=1)
    for f in files[2:]:
        os.rename(f, os.path.join(feed, os.path.basename(f)))
    order_stream.run_order_ingest(spark, feed, out, ckpt, files_per_batch=1)
    order_stream.run_order_ingest(spark, feed, out, ckpt, files_per_batch=1)
    want = clean_orders(raw.orders, known_eval_sets_only=True)
    assert _rows(spark.read.parquet(out)) == _rows(want)


def _streamed(run, spark, batches, *args):
    """Run a stream over lines that arrive in ``batches``; returns its output and checkpoint folders."""
    feed, root = tempfile.mkdtemp(prefix="feed-"), tempfile.mkdtemp(prefix="streams-")
    schema = "order_id long, product_id long, add_to_cart_order int, reordered int"
    for i, rows in enumerate(batches):
        _single_file(spark.createDataFrame(rows, schema), feed, f"feed-{i:03d}.parquet")
        run(spark, feed, *args, f"{root}/out", f"{root}/ck", files_per_batch=1)
    return f"{root}/out", f"{root}/ck"


def test_product_rates_do_not_depend_on_the_order_of_arrival(spark):
    rows = [(1, 10, None, 1), (1, 10, None, 0), (2, 10, 5, None), (2, 10, 2, 1), (3, 10, 4, 0)]
    for batches in ([[row] for row in rows], [[row] for row in reversed(rows)], [rows]):
        out, _ = _streamed(product_rates.run_product_rates, spark, batches)
        assert _rows(product_rates.current_product_rates(spark, out)) == [(10, 3, 1 / 3, 3.0)]
