"""Replays, rule comparison and cross-validation agree with independently made inputs and their laws."""

from __future__ import annotations

import tempfile
from dataclasses import replace

import duckdb
import pytest
from basketwise.plans import model_jobs


def replayed(data_dir: str, holdout: int) -> str:
    """The tables as they stood before each customer's order number ``holdout`` from the end."""
    out = tempfile.mkdtemp(prefix="replay-")
    con = duckdb.connect()
    for name in ("basket_orders", "prior_lines", "products", "aisles", "departments"):
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM '{data_dir}/{name}.parquet'")
    con.execute("CREATE TABLE o AS SELECT DISTINCT * REPLACE (lower(trim(eval_set, ' ' || chr(9))) AS eval_set) FROM basket_orders")
    con.execute(
        "CREATE TABLE r AS SELECT order_id, count(*) OVER (PARTITION BY user_id) AS n, row_number() OVER "
        "(PARTITION BY user_id ORDER BY order_number DESC, order_id DESC) AS k FROM o WHERE eval_set = 'prior'"
    )
    h = holdout
    selects = {
        "basket_orders": f"SELECT o.* REPLACE (if(k = {h}, 'train', 'prior') AS eval_set) FROM o JOIN r USING (order_id) WHERE n > {h} AND k >= {h}",
        "prior_lines": f"SELECT l.* FROM prior_lines l LEFT JOIN r USING (order_id) WHERE (n > {h} AND k > {h}) OR l.order_id NOT IN (SELECT order_id FROM o)",
        "train_lines": f"SELECT l.* FROM prior_lines l JOIN r USING (order_id) WHERE n > {h} AND k = {h}",
        "products": "FROM products", "aisles": "FROM aisles", "departments": "FROM departments",
    }
    for name, select in selects.items():
        con.execute(f"COPY ({select}) TO '{out}/{name}.parquet' (FORMAT parquet)")
    return out


def test_class_reports_of_the_compared_models(spark, sf001):
    rows = model_jobs.comparison_class_reports(spark, sf001).toPandas()
    assert (rows.groupby("model_family").size() == 5).all() and rows.model_family.nunique() == 4
    cells = rows.set_index(["row_label", "model_family"])
    assert (cells.support.groupby("row_label").nunique() == 1).all()
    assert cells.loc["accuracy"].f1.to_dict() == pytest.approx(cells.loc["weighted avg"].recall.to_dict())
