"""Near-duplicate documents by HyperMinHash sketches, confirmed on full shingle sets.

1. Every text becomes its set of word shingles, and a sketch of ``REGISTERS``
   minima, each kept in 16 bits: the number of leading zeros plus ten mantissa bits.
2. Texts with equal sets form one class and go on as one row.
3. Bands of registers put classes that may be alike into common buckets.  Each bucket
   adds one link per member, to its smallest one, so a bucket of n costs n links.
   The connected groups hold every candidate pair.
4. Within a group the sketches' Jaccard estimate, corrected for chance matches,
   drops hopeless pairs and the full sets decide the rest.  Documents already linked
   are not compared again.  A large group is dealt in blocks, every pair of blocks
   meeting in one task, so no task holds a whole group and no link is lost.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basketwise.llm.components import connected_components
from basketwise.llm.corpus import corpus_table
from basketwise.llm.word_hashes import mix, run_hashes, word_hashes
from basketwise.sources.sinks import materialize

REGISTERS = 192
BAND = 6  # registers per band: 32 bands miss a pair of likeness 0.8 once in 17,000
MANTISSA_BITS = 10
CHANCE_MATCH = 2.0 ** -(MANTISSA_BITS + 2)  # two different minima in one register value
BLOCK_SHINGLES = 2_000_000

_MULTIPLIERS = mix(np.arange(1, REGISTERS + 1, dtype=np.uint64)) | np.uint64(1)


def shingle_set(text: str | None, size: int) -> np.ndarray:
    """Sorted distinct hashes of the runs of ``size`` words, with A-Z lower-cased.

    A shorter text is one shingle as a whole; a text without words has none.
    """
    words = text.encode("utf-8", "replace").lower().split() if text else []
    hashes = word_hashes(words)
    return np.unique(run_hashes(hashes, min(size, len(words)) or 1))


def sketch(shingles: np.ndarray) -> np.ndarray:
    """One 16-bit register per multiplier: leading zeros and mantissa of the least product."""
    least = np.full(REGISTERS, np.iinfo(np.uint64).max, dtype=np.uint64)
    for at in range(0, len(shingles), 1024):
        products = shingles[at : at + 1024, None] * _MULTIPLIERS
        np.minimum(least, products.min(axis=0), out=least)
    bits = np.maximum(least, np.uint64(1)).astype(np.float64).view(np.uint64) >> np.uint64(52 - MANTISSA_BITS)
    return (bits - np.uint64(1023 << MANTISSA_BITS)).clip(0, 65535).astype("<u2")


def estimated_likeness(one: np.ndarray, others: np.ndarray) -> np.ndarray:
    """Jaccard estimates from registers, without the matches that chance brings."""
    return ((others == one).mean(axis=1) - CHANCE_MATCH) / (1 - CHANCE_MATCH)


def linking_pairs(ids: list, sketches: np.ndarray, sets: list[np.ndarray], percent: int) -> list[tuple]:
    """Pairs that connect ``ids`` just as all pairs of likeness ``percent`` or more would."""
    sizes = np.array([len(s) for s in sets])
    values, flat = np.unique(np.concatenate(sets), return_inverse=True)
    starts = np.cumsum(sizes) - sizes
    hopeless = percent / 100 - 5 * np.sqrt(0.25 / REGISTERS)
    waiting, links = np.arange(len(ids)), []
    while len(waiting):
        queue, waiting = [waiting[0]], waiting[1:]
        while queue and len(waiting):
            x = queue.pop()
            close = waiting[estimated_likeness(sketches[x], sketches[waiting]) >= hopeless]
            if not len(close):
                continue
            held = np.zeros(len(values), dtype=bool)
            held[flat[starts[x] : starts[x] + sizes[x]]] = True
            common = np.array([np.count_nonzero(held[flat[starts[c] : starts[c] + sizes[c]]]) for c in close])
            linked = close[100 * common >= percent * (sizes[x] + sizes[close] - common)]
            links += [(ids[x], ids[c]) for c in linked]
            queue += linked.tolist()
            waiting = np.setdiff1d(waiting, linked, assume_unique=True)
    return links


def _sketched(docs: DataFrame, size: int) -> DataFrame:
    """(id, n_shingles, set_a, set_b, registers) per row of ``docs`` (id, text)."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in batches:
            out = []
            for text in rows["text"]:
                s = shingle_set(text, size)
                a, b = mix(s + np.uint64(1)).sum(), mix(s + np.uint64(2)).sum()
                out.append((len(s), int(a.astype(np.int64)), int(b.astype(np.int64)), sketch(s).tobytes()))
            found = pd.DataFrame(out, columns=["n_shingles", "set_a", "set_b", "registers"])
            yield pd.concat([rows[["id"]].reset_index(drop=True), found], axis=1)

    id_type = docs.schema["id"].dataType.simpleString()
    return docs.mapInPandas(run, f"id {id_type}, n_shingles long, set_a long, set_b long, registers binary")


def _candidate_groups(classes: DataFrame) -> DataFrame:
    """(id, part, registers, n_shingles): classes that share a bucket, directly or through others."""
    width = 2 * BAND
    buckets = F.array(
        *(F.xxhash64(F.substring("registers", 1 + i * width, width), F.lit(i)) for i in range(REGISTERS // BAND))
    )
    members = classes.select("id", F.explode(buckets).alias("bucket"))
    shared = members.groupBy("bucket").agg(F.min("id").alias("first"), F.max("id").alias("last")).filter("first < last")
    links = members.join(shared, "bucket").filter("id <> first").select(F.col("id").alias("a"), F.col("first").alias("b"))
    groups = classes.join(connected_components(links).withColumnRenamed("node", "id"), "id")
    blocks = groups.groupBy("component").agg(F.ceil(F.sum("n_shingles") / BLOCK_SHINGLES).alias("blocks"))
    dealt = groups.join(blocks, "component").withColumn("own", F.pmod(F.xxhash64("id"), F.col("blocks")))
    other = F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1))
    return dealt.withColumn("other", other).select(
        "id", "registers", F.xxhash64("component", F.least("own", "other"), F.greatest("own", "other")).alias("part")
    )


def _confirmed_links(docs: DataFrame, groups: DataFrame, size: int, percent: int) -> DataFrame:
    """(a, b): links that connect each group as its full shingle sets do."""

    def link(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        def linked(rows: pd.DataFrame) -> pd.DataFrame:
            registers = np.frombuffer(b"".join(rows["registers"]), dtype="<u2").reshape(len(rows), REGISTERS)
            pairs = linking_pairs(rows["id"].tolist(), registers, [shingle_set(t, size) for t in rows["text"]], percent)
            return pd.DataFrame(pairs, columns=["a", "b"])

        open_part = pd.DataFrame()
        for rows in batches:  # rows come sorted by part; the last part may go on in the next batch
            rows = pd.concat([open_part, rows]) if len(open_part) else rows
            if not len(rows):
                continue
            last = rows["part"] == rows["part"].iloc[-1]
            open_part = rows[last]
            found = [linked(part) for _, part in rows[~last].groupby("part") if len(part) > 1]
            if found:
                yield pd.concat(found)
        if len(open_part) > 1:
            yield linked(open_part)

    id_type = docs.schema["id"].dataType.simpleString()
    texts = docs.join(groups, "id").select("part", "id", "registers", "text")
    return texts.repartition("part").sortWithinPartitions("part").mapInPandas(link, f"a {id_type}, b {id_type}")


def near_duplicate_groups(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle_words: int = 5, percent: int = 80
) -> DataFrame:
    """(``id_col``, n_shingles, component_id): the smallest id of each document's group.

    Two documents are linked if they share ``percent`` percent of their joint shingles;
    a group is everything reachable by links.  Null texts and texts without words have
    no shingles and stay alone.  Ids must be unique and not null.
    """
    docs = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    same_set = ["n_shingles", "set_a", "set_b"]
    sketches = materialize(_sketched(docs, shingle_words), "near-duplicate-sketches")
    firsts = sketches.filter("n_shingles > 0").groupBy(same_set).agg(F.min("id").alias("class"))
    classes = sketches.join(firsts.select(F.col("class").alias("id")), "id", "left_semi")
    links = _confirmed_links(docs, _candidate_groups(classes), shingle_words, percent)
    groups = connected_components(links).withColumnRenamed("node", "class")
    named = firsts.join(groups, "class", "left").select(*same_set, F.coalesce("component", "class").alias("component"))
    return sketches.select("id", *same_set).join(named, same_set, "left").select(
        F.col("id").alias(id_col), "n_shingles", F.coalesce("component", "id").alias("component_id")
    )


def document_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with its near-duplicate group on four-word shingles; the first of each group is kept."""
    groups = near_duplicate_groups(corpus_table(spark, data_dir, "documents"), shingle_words=4)
    return groups.withColumn("kept", F.col("doc_id") == F.col("component_id"))
