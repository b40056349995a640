"""Reading the corpus tables, and small helpers that several operators share."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Table ``name`` (a parquet file or a folder of part files) of ``data_dir``."""
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def id_fold(id_column: str, folds: int) -> Column:
    """Fold 0..folds-1 of a row, from the CRC-32 of its id written as text."""
    return (F.crc32(F.col(id_column).cast("string")) % folds).cast("int")


class BoundedCache(dict):
    """A dict that computes missing values and keeps the recently used ones.

    Look-ups of known keys run at plain dict speed.  After ``limit`` new keys the
    content becomes the old generation; keys found there again are carried over,
    the rest is forgotten, so at most ``2 * limit`` entries are held.
    """

    def __init__(self, compute: Callable, limit: int = 200_000):
        super().__init__()
        self._compute, self._limit, self._old = compute, limit, {}

    def __missing__(self, key):
        value = self._old.get(key)
        if value is None:
            value = self._compute(key)
        if len(self) >= self._limit:
            self._old = dict(self)
            self.clear()
        self[key] = value
        return value
