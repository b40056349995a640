"""Texts that are long in an unusual way, and letters from everywhere.  All of them are made up."""

from __future__ import annotations

import random
import time

from pyspark.sql import functions as F

from basketwise.llm.language_profiles import gram_counts, identify_languages, learn_profiles
from basketwise.llm.page_text import parse_page
from basketwise.llm.personal_data import KINDS, find_personal_data, masked


def test_every_letter_counts(spark):
    assert all(len(gram_counts(text)[0]) for text in ("가", "가 가", "倀", "a", "ж"))
    known = spark.createDataFrame([("ko", "가 나 가"), ("en", "the cat")], "lang string, text string")
    docs = spark.createDataFrame([(1, "가"), (2, "the")], "doc_id long, text string")
    found = identify_languages(docs, learn_profiles(known)).orderBy("doc_id").collect()
    assert [r.lang_pred for r in found] == ["ko", "en"]


def test_tables_of_numbers(spark):
    numbers = ", ".join(f"{i % 1000:03d}" for i in range(100_000))
    text = f"{numbers} write to a.b@example.org {numbers}"
    docs = spark.createDataFrame([(1, text)], "doc_id long, text string")
    began = time.monotonic()
    spans = find_personal_data(docs).first().personal_spans
    assert time.monotonic() - began < 60
    assert [(KINDS[s.kind], text[s.start : s.end]) for s in spans] == [("email", "a.b@example.org")]


def test_long_passwords_are_whole(spark):
    password = "x7!" * 40
    docs = spark.createDataFrame([(i, f"login {i} password: {password} ok") for i in range(40)], "doc_id long, text string")
    for r in find_personal_data(docs).collect():
        assert [r.text[s.start : s.end] for s in r.personal_spans] == [password]


def test_unclosed_tags():
    began = time.monotonic()
    page = parse_page("<p>start " + "<font>x</b>" * 100_000 + "</p><li>a<li>b")
    assert time.monotonic() - began < 20
    assert "".join(text for *_, text in page.runs) == "start " + "x" * 100_000 + "ab"


def test_masking_many_overlapping_spans(spark):
    rng = random.Random(5)
    rows = []
    for i in range(60):
        text = "".join(rng.choices("ab é漢😀\n", k=rng.choice([0, 3, 999, 1000, 1001, 4000])))
        starts = sorted(rng.randrange(len(text)) for _ in range(rng.choice([0, 1, 40]) if text else 0))
        rows.append((i, text, [(s, rng.randrange(6), min(len(text), s + rng.choice([1, 5, 1200]))) for s in starts]))
    docs = spark.createDataFrame(rows, "id long, text string, spans array<struct<start:int,kind:int,end:int>>")
    for r in docs.withColumn("masked", masked(F.col("text"), F.col("spans"))).collect():
        expected, at = "", 0
        for start, kind, end in r.spans:
            if start >= at:
                expected += r.text[at:start] + f"<{KINDS[kind].upper()}>"
            at = max(at, end)
        assert r.masked == expected + r.text[at:]


def test_masking_a_long_list_takes_seconds(spark):
    text = "".join(f"10.0.{i % 256}.{i % 99} is up\n" for i in range(60_000))
    docs = spark.createDataFrame([(1, text)], "doc_id long, text string")
    found = find_personal_data(docs)
    started = time.monotonic()
    text = found.select(masked(F.col("text"), F.col("personal_spans")).alias("t")).first().t
    assert text == "<IP> is up\n" * 60_000
    assert time.monotonic() - started < 30
