"""Shared inputs of the jobs: raw tables of one data folder and their cleaned forms.

Each is made when first used and then shared, so a job pays only for the tables it
touches and builds none of them twice.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from basketwise.operators import features
from basketwise.sources.clean import clean_orders, dedupe_lines
from basketwise.sources.layout import parts_of
from basketwise.sources.readers import RawTables, read_raw
from basketwise.sources.sinks import write_clustered


class BasketData:
    """Raw and cleaned tables of one data folder.

    ``parts``      -- parts that orders and lines are dealt to (None: Spark's choice).
    ``orders``     -- distinct orders, eval_set normalised, every eval_set kept.
    ``prior``      -- distinct prior lines (one per order and product).
    ``train``      -- distinct train lines.
    ``pair_table`` -- pair values and rate sums, written once (runs a job).
    ``uxp``        -- the user-by-product feature table (nulls kept).
    ``features``   -- the same with the three sparse features filled with 0.
    """

    def __init__(self, spark: SparkSession, data_dir: str, fmt: str = "parquet", raw: RawTables | None = None):
        """``raw`` takes the place of the folder's own tables, for instance to replay an earlier state."""
        self.spark = spark
        self.data_dir = data_dir
        self.raw: RawTables = raw or read_raw(spark, data_dir, fmt)

    @cached_property
    def parts(self) -> int | None:
        return parts_of(self.raw.prior_lines)

    @cached_property
    def orders(self) -> DataFrame:
        return clean_orders(self.raw.orders, parts=self.parts)

    @cached_property
    def valid_orders(self) -> DataFrame:
        return clean_orders(self.raw.orders, known_eval_sets_only=True, parts=self.parts)

    @cached_property
    def prior(self) -> DataFrame:
        return dedupe_lines(self.raw.prior_lines, self.parts)

    @cached_property
    def train(self) -> DataFrame:
        return dedupe_lines(self.raw.train_lines, self.parts)

    @cached_property
    def pair_table(self) -> DataFrame:
        return features.pair_table(self.orders, self.prior, self.parts)

    @cached_property
    def uxp(self) -> DataFrame:
        return features.build_uxp(self.pair_table)

    @cached_property
    def features(self) -> DataFrame:
        return features.fill_features(self.uxp)

    def stored_by_order(self, buckets: int = 512) -> BasketData:
        """The same data with its cleaned orders and lines written once in buckets of order_id.

        Worth it when several jobs follow: none of them shuffles the lines to join them with
        their orders or to group them by order.
        """
        stored = BasketData(self.spark, self.data_dir, raw=self.raw)
        for table in ("orders", "prior", "train"):
            setattr(stored, table, write_clustered(getattr(self, table), "order_id", buckets, f"{table}-by-order"))
        return stored
