from __future__ import annotations

import hashlib
import random

import pytest

from logtiming.llm.conversation_trie import prefix_trie

COLUMNS = ["conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", "ends_sha256"]


def brute(rows, ids=()):
    """Every prefix of every conversation, and every pair of a node and one below it."""
    talks = {c: [] for c in ids}
    for c, turn, role, text in rows:
        if c is not None:
            talks.setdefault(c, []).append((turn is not None, turn or 0, role or "", text or ""))
    members = {}
    for c, turns in talks.items():
        path = tuple((role, text) for *_, role, text in sorted(turns, key=lambda t: t[:2]))
        for depth in range(len(path) + 1):
            members.setdefault(path[:depth], []).append((c, len(path) == depth))
    out = []
    for node, inside in members.items():
        below = [other for other in members if other[: len(node)] == node]
        children = {p: [q for q in members if q and q[:-1] == p] for p in below}
        ends = ",".join(str(c) for c in sorted(c for c, last in inside if last))
        out.append((
            min(inside)[0], len(node), min(members[node[:-1]])[0] if node else None, len(inside), len(children[node]),
            sum(not found for found in children.values()),
            sum((len(members[p]) - 1) * len(p[-1][1]) for p in below if p),
            hashlib.sha256(ends.encode()).hexdigest(),
        ))
    return sorted(out, key=str)


@pytest.mark.parametrize("block_turns", [1, 4])
def test_matches_all_prefixes(spark, block_turns):
    rng = random.Random(4)
    # Made-up turns from a few texts, so that conversations share openings, repeat or contain each other.
    rows = []
    for c in rng.sample(range(-50, 100_000), 80):
        length = rng.randrange(1, 12)
        opening = rng.choice(["", "aa", "ab"])
        said = [*opening, *(rng.choice("abc") for _ in range(length))]
        rows += [(c, t, ("user", "assistant")[t % 2], s * rng.choice([3, 3, 3, 4])) for t, s in enumerate(said)]
    rows += [(7, None, None, "first"), (7, 0, "user", None), (None, 0, "user", "nobody's"), (8, 0, "user", ""), (9, 0, "user", "")]
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string").selectExpr("*", "1 as node", "'x' as depth")
    ids = spark.createDataFrame([(200_000,), (8,), (200_001,)], "conv_id long")
    got = prefix_trie(spark, turns, ids, block_turns).select(*COLUMNS).collect()
    assert sorted(map(tuple, got), key=str) == brute(rows, [200_000, 8, 200_001])


def test_without_conversations_and_without_turns(spark):
    turns = spark.createDataFrame([], "conv_id long, turn long, role string, text string")
    assert prefix_trie(spark, turns).count() == 0
    (root,) = prefix_trie(spark, turns, spark.createDataFrame([(5,), (3,)], "conv_id long")).select(*COLUMNS).collect()
    assert tuple(root) == (3, 0, None, 2, 0, 1, 0, hashlib.sha256(b"3,5").hexdigest())
