"""The tree of shared starts against one built turn by turn, on made-up chat turns."""

from __future__ import annotations

import hashlib
import random
from collections import defaultdict

from tidemark.llm.prefixes import shared_prefixes

SCHEMA = "conv_id long, turn int, role string, text string, depth string"
COLUMNS = ["conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_bytes", "ends_sha256"]


def tree(conversations: dict[int, list[tuple]]) -> list[tuple]:
    members, ends = defaultdict(list), defaultdict(list)
    for conv, turns in conversations.items():
        ends[tuple(turns)].append(conv)
        for d in range(len(turns) + 1):
            members[tuple(turns[:d])].append(conv)
    rows = []
    for node, convs in members.items():
        below = [n for n in members if n[:len(node)] == node]
        leaves = [n for n in below if not any(len(m) == len(n) + 1 and m[:-1] == n for m in members)]
        saved = sum((len(members[n]) - 1) * len(n[-1][1].encode()) for n in below if n)
        ids = ",".join(map(str, sorted(ends[node])))
        rows.append((min(convs), len(node), min(members[node[:-1]]) if node else None, len(convs),
                     sum(len(n) == len(node) + 1 for n in below), len(leaves), saved, hashlib.sha256(ids.encode()).hexdigest()))
    return sorted(rows, key=repr)


def test_tree_matches_direct_one(spark):
    rng = random.Random(7)
    conversations: dict[int, list[tuple]] = {}
    for conv in range(60):
        turns = list(conversations[rng.randrange(conv)][:rng.randrange(12)]) if conv else []
        turns += [(rng.choice(["user", "assistant"]), rng.choice(["", "né", "ok", "b,b"])) for _ in range(rng.randrange(9))]
        conversations[conv] = turns if conv % 7 else conversations.get(conv - 7, turns)
    conversations[99] = [("user", f"line {i % 5}") for i in range(150)]  # spreads over several tasks
    rows = [(c, i, *t, "x") for c, turns in conversations.items() for i, t in enumerate(turns)]
    rng.shuffle(rows)
    ids = spark.createDataFrame([(c,) for c in [*conversations, None]], "conv_id long")
    got = shared_prefixes(spark.createDataFrame(rows, SCHEMA).repartition(5), ids).select(*COLUMNS).collect()
    assert sorted(map(tuple, got), key=repr) == tree(conversations)


def test_odd_turns(spark):
    rows = [(1, None, "user", "a", ""), (1, 2, None, None, ""), (1, 2, None, None, ""), (2, 0, "user", "a", ""), (2, 5, "", "", ""),
            (None, 0, "user", "a", "")]
    got = shared_prefixes(spark.createDataFrame(rows, SCHEMA)).select(*COLUMNS).collect()
    assert sorted(map(tuple, got), key=repr) == tree({1: [("user", "a"), ("", ""), ("", "")], 2: [("user", "a"), ("", "")]})
    assert shared_prefixes(spark.createDataFrame([], SCHEMA)).count() == 0
