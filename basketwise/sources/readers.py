"""Typed reads of the raw tables.

Every read goes through ``read_table`` with the declared schema, so column
pruning and filters reach the parquet scan and the types are fixed up front.
CSV exports of the same tables (one header row, quoted names with commas) are
read with the same schemas.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from basketwise.sources.schemas import SCHEMAS


# One CSV dialect for reading and writing.  White space, line breaks, quotes and backslashes in a
# text come back unchanged, and an empty text ("") stays apart from a missing value (nothing).
CSV_FORMAT = {
    "header": True,
    "quote": '"',
    "escape": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


# What the reader puts in place of nothing between two commas.  It must differ from "", or
# empty texts would be read as missing too.
_MISSING = "\0"


def table_path(base_dir: str, name: str, fmt: str = "parquet") -> str:
    """Location of raw table ``name`` under ``base_dir``."""
    return f"{base_dir.rstrip('/')}/{name}.{fmt}"


def read_table(
    spark: SparkSession, base_dir: str, name: str, fmt: str = "parquet"
) -> DataFrame:
    """Read raw table ``name`` with its declared schema.

    ``fmt`` is ``parquet`` (default) or ``csv``.  CSV files carry a header row;
    product names may hold quoted commas and doubled quotes.
    """
    schema = SCHEMAS[name]
    path = table_path(base_dir, name, fmt)
    if fmt == "parquet":
        return spark.read.schema(schema).parquet(path)
    if fmt == "csv":
        return spark.read.schema(schema).options(**CSV_FORMAT, multiLine=True, nullValue=_MISSING, mode="FAILFAST").csv(path)
    raise ValueError(f"unsupported format {fmt!r}")


@dataclass(frozen=True)
class RawTables:
    """The six raw tables of one data set, as read (nothing cleaned)."""

    orders: DataFrame
    prior_lines: DataFrame
    train_lines: DataFrame
    products: DataFrame
    aisles: DataFrame
    departments: DataFrame

    def by_name(self) -> dict[str, DataFrame]:
        return {
            "basket_orders": self.orders,
            "prior_lines": self.prior_lines,
            "train_lines": self.train_lines,
            "products": self.products,
            "aisles": self.aisles,
            "departments": self.departments,
        }


def read_raw(spark: SparkSession, base_dir: str, fmt: str = "parquet") -> RawTables:
    """All six raw tables of ``base_dir``.  Reads are lazy: unused tables cost nothing."""
    return RawTables(
        orders=read_table(spark, base_dir, "basket_orders", fmt),
        prior_lines=read_table(spark, base_dir, "prior_lines", fmt),
        train_lines=read_table(spark, base_dir, "train_lines", fmt),
        products=read_table(spark, base_dir, "products", fmt),
        aisles=read_table(spark, base_dir, "aisles", fmt),
        departments=read_table(spark, base_dir, "departments", fmt),
    )
