from __future__ import annotations

import math
import random

import numpy as np
import pytest

from logtiming.llm.near_duplicates import likely, near_duplicates, sketched


def brute(rows, percent=85):
    """Every pair on full sets, then union-find."""
    sets = []
    for _, text in rows:
        lowered = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
        for space in "\t\n\v\f\r":
            lowered = lowered.replace(space, " ")
        words = [w for w in lowered.split(" ") if w]
        sets.append({tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set())
    parent = list(range(len(rows)))

    def top(i):
        while parent[i] != i:
            i = parent[i]
        return i

    for i in range(len(rows)):
        for j in range(i):
            if sets[i] and sets[j] and 100 * len(sets[i] & sets[j]) >= percent * len(sets[i] | sets[j]):
                parent[top(i)] = top(j)
    groups = {}
    for i in range(len(rows)):
        groups.setdefault(top(i), []).append(rows[i][0])
    return sorted((rows[i][0], len(sets[i]), min(groups[top(i)])) for i in range(len(rows)))


def edited(words, changes, rng):
    words = list(words)
    for _ in range(changes):
        words[rng.randrange(len(words))] = f"new{rng.randrange(10**6)}"
    return " ".join(words)


@pytest.mark.parametrize("block", [1024, 5])
def test_matches_all_pairs(spark, block):
    rng = random.Random(3)
    rows = [(900, None), (901, ""), (902, " \n"), (903, "One two"), (904, "one  TWO"), (905, "ünï ünï"), (906, "long " * 5000)]
    base = [f"w{rng.randrange(500)}" for _ in range(200)]
    rows += [(100 + i, edited(base, rng.randrange(9), rng)) for i in range(60)]
    # A chain: each text is near the one before it, and the ends are far apart.
    chain = [f"c{i}" for i in range(150)]
    for i in range(25):
        chain = chain[3:] + [f"d{i}-{k}" for k in range(3)]
        rows.append((300 - i, " ".join(chain)))
    rows += [(500 + i, " ".join(f"x{rng.randrange(9)}" for _ in range(rng.randrange(1, 12)))) for i in range(60)]
    rows += [(500, rows[-1][1]), rows[-1]]
    docs = spark.createDataFrame([(i, t, "a", 1) for i, t in rows], "doc_id long, text string, text_set string, bucket int")
    got = sorted((r.doc_id, r.n_shingles, r.component_id) for r in near_duplicates(spark, docs, block=block).collect())
    assert got == brute(rows)


def test_empty_table_and_null_ids(spark):
    schema = "doc_id long, text string"
    assert near_duplicates(spark, spark.createDataFrame([], schema), 85).count() == 0
    rows = near_duplicates(spark, spark.createDataFrame([(None, "a b"), (3, "a b"), (None, "c")], schema)).collect()
    assert sorted((r.component_id is None, r.component_id or 0) for r in rows) == [(False, 3), (False, 3), (True, 0)]


def test_sketches_keep_links_and_turn_away_less_similar_pairs():
    rng = np.random.default_rng(3)
    for size in (1, 4, 40, 300, 5000):
        # Two sets of `part` hashes each, out of a union of `size`.
        for part, least, most in ((math.ceil(0.925 * size), 40, 40), (int(0.85 * size), 0, 4)):
            found = 0
            for _ in range(40 if part else 0):
                union = rng.integers(0, 1 << 64, size, dtype=np.uint64)
                one, other = np.sort(union[:part]), np.sort(union[size - part :])
                others = np.frombuffer(sketched(other), dtype=np.uint8).reshape(1, -1)
                found += len(likely(np.frombuffer(sketched(one), dtype=np.uint8), part, others, np.array([part]), 85))
            assert least <= found <= most
