"""Validation rules, repeats and quarantine of the ingest step."""

from __future__ import annotations

import tempfile

from basketwise.operators import ingest
from basketwise.plans import ingest_jobs
from basketwise.sources import schemas
from basketwise.sources.readers import read_table
from basketwise.sources.sinks import write_csv


def test_orders_rules_and_counts(spark):
    # made-up feed rows: one exact repeat, one row per broken rule, nulls that break nothing
    rows = [
        (1, 1, "prior", 1, 0, 0, None),
        (1, 1, "prior", 1, 0, 0, None),
        (2, 1, " Train\t", 2, 6, 23, 30.0),
        (3, 2, "later", 1, 0, 0, None),
        (4, 2, "prior", 0, 0, 0, None),
        (5, 2, "prior", 2, 7, 0, 1.0),
        (6, 2, "prior", 3, 0, 24, 1.0),
        (7, 2, "test", 4, 0, 0, 31.0),
        (8, 3, "prior", 1, None, None, None),
    ]
    df = spark.createDataFrame(rows, schemas.ORDERS)
    checked = ingest.with_violations(ingest.distinct_with_copies(df), "basket_orders")
    report = ingest.ingest_report("basket_orders", checked).first()
    assert tuple(report) == ("basket_orders", 9, 1, 5, 3)
    broken = {r.order_id: r.violations for r in checked.filter("size(violations) > 0").collect()}
    assert broken == {
        3: ["eval_set_unknown"],
        4: ["order_number_below_1"],
        5: ["order_dow_out_of_range"],
        6: ["order_hour_out_of_range"],
        7: ["gap_out_of_range"],
    }
    clean = ingest.clean_rows(checked, "basket_orders", df.columns)
    assert {r.order_id: r.eval_set for r in clean.collect()} == {1: "prior", 2: "train", 8: "prior"}


def test_line_rules(spark):
    rows = [(1, 1, 1, 1), (1, 2, 0, 0), (1, 3, 2, 2), (1, 4, None, None)]
    df = spark.createDataFrame(rows, schemas.ORDER_LINES)
    checked = ingest.with_violations(ingest.distinct_with_copies(df), "prior_lines")
    report = ingest.ingest_report("prior_lines", checked).first()
    assert tuple(report) == ("prior_lines", 4, 0, 2, 2)


def test_csv_files_keep_every_character(spark):
    # Made-up names that CSV files often damage.
    names = ['a,"b"', " lead", "trail ", "x\ny", "x\r\ny", "\\", '\\"', "", None, "é😀", '"', '""', "#x", "\t", "null", " "]
    products = spark.createDataFrame([(i, n, i, None) for i, n in enumerate(names)], schemas.SCHEMAS["products"])
    folder = tempfile.mkdtemp(prefix="csv-")
    write_csv(products, f"{folder}/products.csv")
    loaded = read_table(spark, folder, "products", "csv")
    assert [r.product_name for r in loaded.orderBy("product_id").collect()] == names
    totals = {r.column_name: r for r in ingest_jobs.control_totals(loaded, "products").collect()}
    assert totals["product_name"].non_null == len(names) - 1
    assert totals["product_name"].control_total == sum(len(n) for n in names if n is not None)
    assert totals["department_id"].control_total is None
