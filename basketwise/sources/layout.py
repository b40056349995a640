"""Into how many parts the large tables are dealt, so that a task's memory does not grow with the table."""

from __future__ import annotations

from pyspark.sql import DataFrame

ROWS_PER_PART = 1_000_000


def parts_of(table: DataFrame) -> int | None:
    """Parts of about ``ROWS_PER_PART`` rows each, or None if the rows are few enough for Spark's own choice.

    Spark sizes parts by their compressed bytes, and order lines compress so well that one part
    would hold many millions of them.  For parquet files the count reads only the footers.
    """
    parts = -(-table.count() // ROWS_PER_PART)
    return parts if parts > table.sparkSession.sparkContext.defaultParallelism else None


def dealt(df: DataFrame, key: str, parts: int | None) -> DataFrame:
    """``df`` with all rows of a key in one part, of so many ``parts`` (see :func:`parts_of`)."""
    return df.repartition(parts, key) if parts else df.repartition(key)
