"""The prefix tree against one built turn by turn in plain Python."""

import hashlib
import random

import pytest

from dosewise.llm.prefix_trie import NODE_COLUMNS, prefix_trie

TURNS = "conv_id long, turn int, role string, text string, depth string"


def built(rows, silent=()):
    """Every node of the tree, from dictionaries of prefixes."""
    talks = {c: [] for c in silent}
    for conv, turn, role, text, *_ in rows:
        if conv is not None:
            talks.setdefault(conv, []).append((turn is not None, turn or 0, role or "", text or ""))
    paths = {c: tuple(t[2:] for t in sorted(turns)) for c, turns in talks.items()}
    members = {}
    for conv, path in paths.items():
        for depth in range(len(path) + 1):
            members.setdefault(path[:depth], []).append(conv)
    out = set()
    for prefix, convs in members.items():
        under = [p for p in members if p[:len(prefix)] == prefix]
        leaves = [p for p in under if not any(len(q) == len(p) + 1 and q[:-1] == p for q in under)]
        ends = sorted(c for c in convs if len(paths[c]) == len(prefix))
        out.add((min(convs), len(prefix), min(members[prefix[:-1]]) if prefix else None, len(convs),
                 sum(len(p) == len(prefix) + 1 for p in under), len(leaves),
                 sum((len(members[p]) - 1) * len(p[-1][1].encode()) for p in under if p),
                 hashlib.sha256(",".join(map(str, ends)).encode()).hexdigest()))
    return out


def found(df):
    assert df.columns == list(NODE_COLUMNS)
    rows = [tuple(r) for r in df.collect()]
    assert len(rows) == len(set(rows))
    return set(rows)


# Chat turns made up for the test.
@pytest.mark.parametrize("seed,block", [(1, 4), (2, 2), (3, 1)])
def test_random_conversations(spark, seed, block):
    rng = random.Random(seed)
    rows = [(conv, turn, rng.choice(["user", "assistant"]) if rng.random() < 0.1 else "user", rng.choice(["yes", "nö", "yes"]), "x")
            for conv in range(-3, 60) for turn in range(rng.randrange(1, 12))]
    rng.shuffle(rows)
    assert found(prefix_trie(spark.createDataFrame(rows, TURNS), block_turns=block)) == built(rows)


def test_odd_conversations(spark):
    long = "word " * 20_000
    rows = [(1, 0, "user", "hi", None), (2, 0, "user", "hi", None), (2, None, "user", "first", None), (3, None, "user", "first", None),
            (3, 1, None, None, None), (4, 1, "", "", None), (None, 1, "user", "nobody", None), (5, 1, "user", long, None),
            (5, 1, "user", long, None), (6, 1, "user", long, None), (7, 1, "b", "a", None), (7, 1, "a", "b", None)]
    turns = spark.createDataFrame(rows, TURNS)
    silent = spark.createDataFrame([(8,), (0,), (None,), (8,), (1,)], "conv_id long")
    assert found(prefix_trie(turns, silent)) == built(rows, [0, 8])
    assert prefix_trie(turns.where("false")).count() == 0
    assert found(prefix_trie(turns.where("false"), silent)) == built([], [0, 1, 8])


def test_many_equal_conversations(spark):
    rows = [(conv, turn, "user", f"same {turn}", None) for conv in range(0, 400_000, 1000) for turn in range(9)]
    assert found(prefix_trie(spark.createDataFrame(rows, TURNS))) == built(rows)
