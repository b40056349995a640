"""Versioned publishing and the write-once sinks."""

from __future__ import annotations

import tempfile

import pytest

from basketwise.sources import sinks


def test_revision_round_trip_and_replace(spark):
    store = tempfile.mkdtemp(prefix="store-")
    first = spark.createDataFrame([(1, None), (2, 0.5)], "user_id long, ratio double")
    sinks.publish_revision(first, store, "v1.0")
    assert sorted(map(tuple, sinks.load_revision(spark, store, "v1.0").collect()), key=str) == [(1, None), (2, 0.5)]
    other = spark.createDataFrame([(9, 1.0)], "user_id long, ratio double")
    sinks.publish_revision(other, store, "v2.0")
    again = spark.createDataFrame([(3, 0.25)], "user_id long, ratio double")
    sinks.publish_revision(again, store, "v1.0")
    assert [tuple(r) for r in sinks.load_revision(spark, store, "v1.0").collect()] == [(3, 0.25)]
    assert [tuple(r) for r in sinks.load_revision(spark, store, "v2.0").collect()] == [(9, 1.0)]
    with pytest.raises(FileNotFoundError):
        sinks.load_revision(spark, store, "v9.9")


def test_submission_csv_has_header(spark):
    out = tempfile.mkdtemp(prefix="sub-") + "/submission"
    sub = spark.createDataFrame([(5, "1 2"), (6, "None")], "order_id long, products string")
    sinks.write_submission(sub.coalesce(1), out)
    text = spark.read.text(out).collect()
    assert text[0].value == "order_id,products"
    with pytest.raises(Exception):
        sinks.write_submission(sub, out)
