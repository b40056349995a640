"""The conversation trie on small made-up conversations, against one built in plain Python."""

from __future__ import annotations

import random
from collections import defaultdict
from hashlib import sha256

from basketwise.llm.conversation_trie import trie_report

COLUMNS = "conv_id long, turn long, role string, text string, prefix string"


def trie_by_hand(conversations):
    """conversations: id -> list of (role, text)."""
    members = defaultdict(list)
    for c, turns in conversations.items():
        for d in range(len(turns) + 1):
            members[tuple(turns[:d])].append(c)
    rows = set()
    for node, ids in members.items():
        below = [x for x in members if x[: len(node)] == node]
        children = [x for x in below if len(x) == len(node) + 1]
        ends = sorted(c for c in ids if len(conversations[c]) == len(node))
        rows.add((
            min(ids), len(node), min(members[node[:-1]]) if node else None, len(ids), len(children),
            sum(not any(len(y) == len(x) + 1 and y[: len(x)] == x for y in below) for x in below),
            sum((len(members[x]) - 1) * len(x[-1][1].encode()) for x in below if x),
            sha256(",".join(map(str, ends)).encode()).hexdigest(),
        ))
    return rows


def test_trie_equals_one_built_by_hand(spark):
    rng = random.Random(3)
    conversations = {}
    for c in range(150):
        said = [(rng.choice(["user", "assistant", ""]), rng.choice(["", "a", "é漢", "long " * 5])) for _ in range(rng.randint(0, 5))]
        conversations[c * 30_000 if c % 7 else -c] = said
    conversations[99] = [("user", "hi")] * 40
    rows = [(c, t, role, text, "x") for c, turns in conversations.items() for t, (role, text) in enumerate(turns)]
    rows = [(c, t or None, role or None, text or None, x) for c, t, role, text, x in rows] + [(None, 1, "user", "lost", "x")]
    rng.shuffle(rows)
    ids = spark.createDataFrame([(c,) for c in conversations], "conv_id long")
    found = trie_report(spark.createDataFrame(rows, COLUMNS), ids).collect()
    assert len(found) == len(set(found)) and set(map(tuple, found)) == trie_by_hand(conversations)


def test_no_conversations_and_silent_ones(spark):
    turns = spark.createDataFrame([], COLUMNS)
    assert trie_report(turns).count() == 0
    ids = spark.createDataFrame([(5,), (5,), (3,)], "conv_id long")
    assert list(map(tuple, trie_report(turns, ids).collect())) == [(3, 0, None, 2, 0, 1, 0, sha256(b"3,5").hexdigest())]
