"""Ingest job: typed read of the six raw tables, repeats dropped, invalid rows
quarantined with the rules they break, clean tables written.
"""

from __future__ import annotations

from functools import reduce

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basketwise.operators import ingest
from basketwise.operators.order_lines import repaired_lines
from basketwise.plans.context import BasketData
from basketwise.sources import sinks
from basketwise.sources.clean import LINE_COLUMNS
from basketwise.sources.readers import read_raw
from basketwise.sources.sinks import materialize
from basketwise.sources.workspace import new_run_dir


def ingest_tables(spark: SparkSession, data_dir: str, out_dir: str) -> DataFrame:
    """Write ``<out_dir>/clean/<table>`` and ``<out_dir>/quarantine/<table>``; return the report.

    Each table is de-duplicated once (one shuffle); the checked rows are
    persisted so that the clean write, the quarantine write and the counts
    all read them instead of scanning and shuffling the input three times.
    """
    reports = []
    for name, raw in read_raw(spark, data_dir).by_name().items():
        checked = ingest.with_violations(ingest.distinct_with_copies(raw), name).persist(
            StorageLevel.MEMORY_AND_DISK
        )
        try:
            sinks.write_parquet(ingest.clean_rows(checked, name, raw.columns), f"{out_dir}/clean/{name}")
            quarantined = checked.filter("size(violations) > 0").drop("copies")
            sinks.write_parquet(quarantined, f"{out_dir}/quarantine/{name}")
            reports.append(ingest.ingest_report(name, checked).collect()[0])
        finally:
            checked.unpersist()
    return spark.createDataFrame(
        reports, "table_name string, rows_read bigint, repeated_rows bigint, invalid_rows bigint, rows_written bigint"
    )


def ingest_raw_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the ingest into a new folder of the workspace and return its report."""
    return ingest_tables(spark, data_dir, new_run_dir(spark, "ingest"))


def control_totals(table: DataFrame, name: str) -> DataFrame:
    """Per column of ``table``: its rows, its values, and the sum of its numbers or characters."""

    def total(column: str, kind: str):
        if kind in ("float", "double"):
            return F.sum(column)
        whole = F.length(column) if kind == "string" else F.col(column)
        return F.sum(whole.cast("decimal(20,0)")).cast("double")  # exact, whatever the order of adding

    sums = table.agg(
        F.count(F.lit(1)).alias("rows"),
        *(F.struct(F.count(c).alias("n"), total(c, kind).alias("total")).alias(c) for c, kind in table.dtypes),
    )
    lines = (
        F.struct(
            F.lit(name).alias("table_name"), F.lit(c).alias("column_name"), F.col("rows"),
            F.col(f"{c}.n").alias("non_null"), F.col(f"{c}.total").alias("control_total"),
        )
        for c in table.columns
    )
    return sums.select(F.inline(F.array(*lines)))


def load_csv_files(spark: SparkSession, csv_dir: str) -> DataFrame:
    """Load the six raw tables from ``<csv_dir>/<table>.csv``, write them typed, and return control totals."""
    loaded = read_raw(spark, csv_dir, "csv").by_name()
    totals = [control_totals(materialize(table, f"loaded-{name}"), name) for name, table in loaded.items()]
    return reduce(DataFrame.unionByName, totals)


def repaired_order_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write consistent copies of both line tables; return all their lines, corrected ones marked.

    The copies have the raw tables' names and columns.  Lines of unknown orders are set aside
    as ``unknown_orders``.
    """
    return repair_lines(BasketData(spark, data_dir), new_run_dir(spark, "repaired-order-lines"))


def repair_lines(d: BasketData, out_dir: str) -> DataFrame:
    """As :func:`repaired_order_lines`, from the tables of ``d`` into the new folder ``out_dir``."""
    tables = {"prior_lines": d.raw.prior_lines, "train_lines": d.raw.train_lines}
    lines = reduce(DataFrame.unionByName, (t.withColumn("line_table", F.lit(name)) for name, t in tables.items()))
    repaired = materialize(repaired_lines(d.orders, lines, d.parts), "repaired-lines")
    for name in tables:
        sinks.write_parquet(repaired.filter(F.col("line_table") == name).select(*LINE_COLUMNS), f"{out_dir}/{name}.parquet")
    unknown = lines.join(d.orders.select("order_id"), "order_id", "left_anti")
    sinks.write_parquet(unknown, f"{out_dir}/unknown_orders.parquet")
    return repaired
