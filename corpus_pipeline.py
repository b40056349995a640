"""The corpus pipeline: from raw documents to packed training sequences.

Each stage takes the documents its predecessor kept.  ``run`` writes every stage's result
as Parquet to the shared folder that ``spark.checkpoint.dir`` names and reads it back, so
a lost executor never costs more than the current stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basketwise.llm.bpe_table import default_vocabulary, read_vocabulary
from basketwise.llm.corpus import corpus_table
from basketwise.llm.curve_packing import pack_documents
from basketwise.llm.language_profiles import UNDETERMINED, identify_languages, learn_profiles, likeness_limits
from basketwise.llm.near_duplicates import near_duplicate_groups
from basketwise.llm.personal_data import find_personal_data, masked
from basketwise.llm.quality_rules import good_documents
from basketwise.sources.sinks import materialize


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail the base rules or a certified quality rule."""
    return good_documents(docs, corpus_table(spark, sf_dir, "labels"))


def keep_known_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents in no recognisable language; fill in missing languages.

    If no document has a language to learn from, only texts without letters are dropped.
    """
    profiles = learn_profiles(docs)
    if not profiles.languages:
        return docs.filter(F.col("text").rlike(r"\p{L}"))
    named = identify_languages(docs, profiles, lang_out="__lang", score_out="__likeness")
    limits = F.create_map(*(F.lit(x) for pair in likeness_limits(docs, profiles).items() for x in pair))
    known = named.filter((F.col("__lang") != UNDETERMINED) & (F.col("__likeness") >= limits[F.col("__lang")]))
    return known.withColumn("lang", F.coalesce("lang", "__lang")).select(docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one row of every near-duplicate group, the one with the smallest id.

    Ids may repeat or be null: each row gets a key of its own, written before it is used,
    since Spark would number the rows anew on every reading.
    """
    rows = materialize(docs.withColumn("__row", F.monotonically_increasing_id()), "near-duplicate-rows")
    groups = near_duplicate_groups(rows, id_col="__row").join(rows.select("__row", "doc_id"), "__row")
    smallest = F.min(F.struct(F.isnull("doc_id").alias("no_id"), "doc_id", "__row"))
    first = groups.groupBy("component_id").agg(smallest.alias("first")).select("first.__row")
    return rows.join(first, "__row", "left_semi").select(docs.columns)


def mask_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace personal data in the texts by its kind."""
    found = find_personal_data(docs)
    clean = found.withColumn("text", masked(F.col("text"), F.col("personal_spans")))
    return clean.withColumn("n_chars", F.length("text").cast("long")).select(docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack the documents into sequences of 2,048 tokens."""
    return pack_documents(docs, read_vocabulary(default_vocabulary()))


STAGES = [
    ("quality rules", keep_good_quality),
    ("language identification", keep_known_language),
    ("near-duplicate removal", drop_near_duplicates),
    ("personal data", mask_personal_data),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the table ``documents`` of ``sf_dir``."""
    docs = corpus_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), f"corpus-pipeline-{name.replace(' ', '-')}")
    return docs
