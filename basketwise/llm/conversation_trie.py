"""The prefix trie of a set of conversations: what they share, turn by turn.

A node stands for the first turns that its members have in common, so the trie shows how
much of a set of conversations need be stored, or run through a model, only once.

Conversations with equal turns first collapse into one sequence with a weight and the list
of its ends.  A sequence that is a proper prefix of another ends at an inner node; an
anti-join leaves the others, the leaves.  Every prefix of a sequence then carries the
sequence's weight to its node, where partial sums meet: a first turn that a third of all
conversations share costs one row per task.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketwise.sources.sinks import materialize

ROOT = bytes(16)
BLOCK_BITS = 16  # the ids that end at a node are listed in blocks of 65,536 neighbouring ids


def _steps(turns: DataFrame) -> DataFrame:
    """One row per turn: conv_id, depth, prefix and parent (digests of all turns so far), before and bytes
    (of the texts before and in this turn), last."""
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    said = F.unhex(F.md5(F.concat(F.length(role), F.lit(":"), role, text)))
    rows = turns.filter("conv_id is not null").select(
        "conv_id", "turn", said.alias("said"), F.octet_length(text).cast("long").alias("bytes")
    )

    def follow(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        conversation, prefix, depth, before = None, ROOT, 0, 0
        open_row = pd.DataFrame()
        for rows in batches:
            out = []
            for conv_id, said, size in zip(rows["conv_id"].tolist(), rows["said"], rows["bytes"].tolist()):
                if conv_id != conversation:
                    conversation, prefix, depth, before = conv_id, ROOT, 0, 0
                parent, depth = prefix, depth + 1
                prefix = hashlib.md5(parent + said).digest()
                out.append((conv_id, depth, prefix, parent, before, size))
                before += size
            steps = pd.concat([open_row, pd.DataFrame(out, columns=["conv_id", "depth", "prefix", "parent", "before", "bytes"])])
            if len(steps):  # whether the last row ends its conversation shows in the next batch
                steps["last"] = steps["conv_id"] != steps["conv_id"].shift(-1)
                open_row = steps.iloc[-1:]
                yield steps.iloc[:-1]
        if len(open_row):
            yield open_row.assign(last=True)

    return rows.repartition("conv_id").sortWithinPartitions("conv_id", "turn", "said").mapInPandas(
        follow, "conv_id long, depth long, prefix binary, parent binary, before long, bytes long, last boolean"
    )


def conversation_trie(turns: DataFrame, conversations: DataFrame | None = None) -> tuple[DataFrame, DataFrame]:
    """The nodes of the trie over ``turns`` (conv_id, turn, role, text), and where conversations end.

    Turns go by ``turn`` (nulls first), equal ones in a fixed order of their content; repeated
    rows are repeated turns.  Null roles and texts are empty ones.  Turns without a ``conv_id``
    belong to no conversation and are left out.  ``conversations`` (conv_id) may name
    conversations without turns, which end at the root.

    Nodes: ``prefix`` (a digest that names the node), ``parent``, ``conv_id`` (the smallest
    member), ``depth``, ``parent_conv_id``, ``n_convs``, ``n_children``, ``n_leaves`` and
    ``saved_bytes``: text that members repeat, summed over the node's subtree.
    Ends: ``prefix``, ``block`` and ``conv_ids``, the sorted ids of one block of the
    conversations that end there; ids grow with the block.  No conversations, no nodes.
    """
    steps = materialize(_steps(turns), "trie-steps")
    ends = steps.filter("last").select("conv_id", "prefix", "depth", (F.col("before") + F.col("bytes")).alias("total"))
    if conversations is not None:
        silent = conversations.select("conv_id").filter("conv_id is not null").distinct().join(ends, "conv_id", "left_anti")
        root = silent.select("conv_id", F.lit(ROOT).alias("prefix"), F.lit(0).cast("long").alias("depth"), F.lit(0).cast("long").alias("total"))
        ends = ends.unionByName(root)
    sequences = ends.groupBy("prefix").agg(
        F.min("conv_id").alias("first"), F.count("*").alias("weight"), F.max("depth").alias("length"), F.max("total").alias("total")
    )
    sequences = materialize(sequences, "trie-sequences")

    named = sequences.select("first", "weight", "length", "total")
    places = steps.join(named, steps["conv_id"] == named["first"]).select(*named.columns, "depth", "prefix", "parent", "before", "bytes")
    nothing = F.lit(0).cast("long")
    top = named.select(
        "*", nothing.alias("depth"), F.lit(ROOT).alias("prefix"), F.lit(None).cast("binary").alias("parent"),
        nothing.alias("before"), nothing.alias("bytes"),
    )
    places = materialize(places.unionByName(top), "trie-places")

    # The smallest member of a node is so of the nodes below on its path: each sequence owns the end
    # of its path, and every node has one owner.
    owners = places.groupBy("prefix").agg(F.min("first").alias("first"), F.min(F.struct("depth", "before")).alias("at"))
    owned = owners.groupBy("first").agg(F.min("at").alias("at")).select("first", F.col("at.before").alias("owned_from"))
    inner = places.filter("depth < length").select("prefix").distinct()
    leaves = sequences.join(inner, "prefix", "left_anti").select("first", F.lit(1).alias("leaf"))
    facts = owned.join(leaves, "first", "full_outer")

    rest = F.col("weight") * (F.col("total") - F.col("before"))
    kept_once = F.when(F.isnull("owned_from"), 0).otherwise(F.col("total") - F.greatest("before", "owned_from"))
    nodes = places.join(facts, "first", "left").groupBy("prefix").agg(
        F.min("first").alias("conv_id"), F.max("depth").alias("depth"), F.max("parent").alias("parent"),
        F.sum("weight").alias("n_convs"), F.count("leaf").alias("n_leaves"), F.sum(rest - kept_once).alias("saved_bytes"),
    )
    nodes = materialize(nodes, "trie-nodes")
    children = nodes.filter("parent is not null").groupBy(F.col("parent").alias("prefix")).agg(F.count("*").alias("n_children"))
    above = nodes.select(F.col("prefix").alias("parent"), F.col("conv_id").alias("parent_conv_id"))
    whole = nodes.join(children, "prefix", "left").fillna(0, "n_children").join(above, "parent", "left")
    block = F.shiftright("conv_id", BLOCK_BITS).alias("block")
    return whole, ends.groupBy("prefix", block).agg(F.sort_array(F.collect_list("conv_id")).alias("conv_ids"))


def end_digests(ends: DataFrame) -> DataFrame:
    """(prefix, ends_sha256): digest of the comma-joined ids that end at each node.

    The blocks stream through the digest in order, so no task holds a node's whole list.
    """

    def digest(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        node, state = None, hashlib.sha256()
        for rows in batches:
            done = []
            for prefix, ids in zip(rows["prefix"], rows["ids"]):
                if prefix != node:
                    if node is not None:
                        done.append((node, state.hexdigest()))
                    node, state = prefix, hashlib.sha256(ids.encode())
                else:
                    state.update(b"," + ids.encode())
            yield pd.DataFrame(done, columns=["prefix", "ends_sha256"])
        if node is not None:
            yield pd.DataFrame([(node, state.hexdigest())], columns=["prefix", "ends_sha256"])

    joined = ends.select("prefix", "block", F.array_join(F.col("conv_ids").cast("array<string>"), ",").alias("ids"))
    return joined.repartition("prefix").sortWithinPartitions("prefix", "block").mapInPandas(digest, "prefix binary, ends_sha256 string")


def trie_report(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """Per node its smallest member, depth, parent, counts, repeated text and a digest of the ends."""
    nodes, ends = conversation_trie(turns, conversations)
    return nodes.join(end_digests(ends), "prefix", "left").select(
        "conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", F.col("saved_bytes").alias("saved_tokens"),
        F.coalesce("ends_sha256", F.sha2(F.lit("").cast("binary"), 256)).alias("ends_sha256"),
    )
