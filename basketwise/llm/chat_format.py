"""Chat conversations as training text, with Spark expressions only.

A conversation's turns are collected and sorted; neighbouring turns of one role share
a block; the blocks are joined to one string:

    <|im_start|>user
    first text<|im_next|>second text of the same role<|im_end|>
    <|im_start|>assistant
    ...

Texts cannot forge the marks: a ``<`` and ``|`` that meet in a text (or have only
backslashes between them) get one more backslash between them, which reading takes
out again.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

START, NEXT, END = "<|im_start|>", "<|im_next|>", "<|im_end|>\n"
LINE_BREAK = "<|nl|>"  # a line break inside a role name


def escaped(text: Column) -> Column:
    """``text`` without any mark; null as empty."""
    return F.regexp_replace(F.coalesce(text, F.lit("")), r"<(\\*)\|", r"<\\$1|")


def unescaped(text: Column) -> Column:
    """The inverse of ``escaped``."""
    return F.regexp_replace(text, r"<\\(\\*)\|", r"<$1|")


def format_conversations(
    turns: DataFrame, id_col: str = "conv_id", turn_col: str = "turn", role_col: str = "role",
    text_col: str = "text", trained_role: str = "assistant",
) -> DataFrame:
    """One row per conversation: ``id_col``, ``formatted`` and ``loss_spans``.

    ``loss_spans`` lists start (from 0) and length in code points of every text of
    ``trained_role`` in ``formatted``.  Turns go by ``turn_col`` (nulls first), equal ones
    by role and text; repeated rows are repeated turns.  A null role is an empty one.
    """
    role = F.regexp_replace(escaped(F.col(role_col)), "\n", LINE_BREAK)
    turn = F.struct(F.col(turn_col).alias("turn"), role.alias("role"), escaped(F.col(text_col)).alias("text"))
    sorted_turns = turns.groupBy(F.col(id_col)).agg(F.sort_array(F.collect_list(turn)).alias("__turns"))

    def placed(t: Column, i: Column) -> Column:
        same = F.coalesce(F.get("__turns", i - 1)["role"] == t["role"], F.lit(False))
        goes_on = F.coalesce(F.get("__turns", i + 1)["role"] == t["role"], F.lit(False))
        head = F.when(same, F.lit(NEXT)).otherwise(F.concat(F.lit(START), t["role"], F.lit("\n")))
        return F.struct(
            head.alias("head"), t["text"].alias("text"), F.when(goes_on, F.lit("")).otherwise(F.lit(END)).alias("tail"),
            (t["role"] == trained_role).alias("trained"),
        )

    def with_span(done: Column, p: Column) -> Column:
        start = done["length"] + F.length(p["head"])
        span = F.struct(start.cast("long").alias("start"), F.length(p["text"]).cast("long").alias("length"))
        return F.struct(
            (start + F.length(p["text"]) + F.length(p["tail"])).cast("long").alias("length"),
            F.when(p["trained"], F.array_append(done["spans"], span)).otherwise(done["spans"]).alias("spans"),
        )

    nothing = F.struct(F.lit(0).cast("long").alias("length"), F.array().cast("array<struct<start:bigint,length:bigint>>").alias("spans"))
    blocks = sorted_turns.select(id_col, F.transform("__turns", placed).alias("__blocks"))
    return blocks.select(
        id_col,
        F.array_join(F.transform("__blocks", lambda p: F.concat(p["head"], p["text"], p["tail"])), "").alias("formatted"),
        F.aggregate("__blocks", nothing, with_span)["spans"].alias("loss_spans"),
    )


def read_turns(formatted: Column) -> Column:
    """The turns (role, text) that a formatted conversation holds, in order."""
    blocks = F.slice(F.split(formatted, r"<\|im_start\|>", -1), 2, 1 << 30)

    def turns_of(block: Column) -> Column:
        role = F.substring_index(block, "\n", 1)
        body = F.regexp_replace(F.substr(block, F.length(role) + 2), r"<\|im_end\|>\n$", "")
        plain_role = unescaped(F.regexp_replace(role, r"<\|nl\|>", "\n"))
        return F.transform(
            F.split(body, r"<\|im_next\|>", -1), lambda text: F.struct(plain_role.alias("role"), unescaped(text).alias("text"))
        )

    return F.flatten(F.transform(blocks, turns_of))


def trained_text(formatted: Column, loss_spans: Column) -> Column:
    """All text under the loss mask, unescaped, with nothing between."""
    return F.array_join(
        F.transform(loss_spans, lambda s: unescaped(F.substr(formatted, (s["start"] + 1).cast("int"), s["length"].cast("int")))), ""
    )


def conversation_digests(turns: DataFrame) -> DataFrame:
    """Format ``turns`` (conv_id, turn, role, text) and report what can be read back."""
    read = format_conversations(turns).select(
        "conv_id", F.length("formatted").cast("long").alias("formatted_chars"),
        read_turns(F.col("formatted")).alias("turns"), trained_text(F.col("formatted"), F.col("loss_spans")).alias("loss"),
    )
    spoken = F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n")))
    return read.select(
        "conv_id", F.size("turns").cast("long").alias("n_turns"), F.sha2(F.array_join(spoken, ""), 256).alias("turns_sha256"),
        F.length("loss").cast("long").alias("loss_chars"), F.sha2("loss", 256).alias("loss_sha256"), "formatted_chars",
    )
