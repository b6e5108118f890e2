from __future__ import annotations

import random

import numpy as np
import pytest

from logtiming.llm.jaccard_join import linked_groups, part_keys, similar_documents


def brute(rows, percent, size=3):
    """Every pair on full sets, then the smallest id that links reach."""
    sets = []
    for _, text in rows:
        lowered = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
        for space in "\t\n\v\f\r":
            lowered = lowered.replace(space, " ")
        words = [w for w in lowered.split(" ") if w]
        sets.append({tuple(words[i : i + size]) for i in range(max(1, len(words) - size + 1))} if words else set())
    group = list(range(len(rows)))
    for i in range(len(rows)):
        for j in range(i):
            if sets[i] and sets[j] and 100 * len(sets[i] & sets[j]) >= percent * len(sets[i] | sets[j]) and group[i] != group[j]:
                old, new = group[i], group[j]
                group = [new if g == old else g for g in group]
    least = {}
    for (doc_id, _), g in zip(rows, group, strict=True):
        least[g] = min(doc_id, least.get(g, doc_id))
    return sorted((rows[i][0], len(sets[i]), least[group[i]]) for i in range(len(rows)))


def edited(words, changes, rng):
    words = list(words)
    for _ in range(changes):
        words[rng.randrange(len(words))] = f"new{rng.randrange(10**6)}"
    return " ".join(words)


@pytest.mark.parametrize("block_sets", [4096, 7])
def test_matches_all_pairs(spark, block_sets):
    rng = random.Random(5)
    rows = [(900, None), (901, ""), (902, " \n"), (903, "One two"), (904, "one  TWO"), (905, "ünï ünï"), (906, "long " * 5000)]
    base = [f"w{rng.randrange(500)}" for _ in range(200)]
    rows += [(100 + i, edited(base, rng.randrange(6), rng)) for i in range(60)]
    # A chain: each text is near the one before it, and the ends are far apart.
    chain = [f"c{i}" for i in range(150)]
    for i in range(25):
        chain = chain[3:] + [f"d{i}-{k}" for k in range(3)]
        rows.append((300 - i, " ".join(chain)))
    rows += [(500 + i, " ".join(f"x{rng.randrange(4)}" for _ in range(rng.randrange(1, 30)))) for i in range(80)]
    rows += [(500, rows[-1][1]), rows[-1]]
    docs = spark.createDataFrame([(i, t, "a", 1) for i, t in rows], "doc_id long, text string, text_set string, part int")
    got = similar_documents(spark, docs, block_sets=block_sets).collect()
    assert sorted((r.doc_id, r.n_shingles, r.component_id) for r in got) == brute(rows, 90)


def test_empty_table_null_ids_and_texts_without_company(spark):
    schema = "doc_id long, text string"
    assert similar_documents(spark, spark.createDataFrame([], schema)).count() == 0
    rows = similar_documents(spark, spark.createDataFrame([(None, "a b"), (3, "a b"), (None, "c"), (4, None)], schema)).collect()
    assert sorted((r.doc_id or 0, r.component_id or 0) for r in rows) == [(0, 0), (0, 3), (3, 3), (4, 4)]


def test_sets_at_the_threshold_share_a_part():
    rng = np.random.default_rng(1)
    for percent in (51, 60, 85, 90, 95, 99):
        for _ in range(100):
            union = rng.integers(0, 1 << 64, int(rng.integers(1, 500)), dtype=np.uint64)
            lost = (100 - percent) * len(union) // 100
            first = int(rng.integers(0, lost + 1))
            one, other = np.sort(union[first:]), np.sort(union[: len(union) - lost + first])
            keys = part_keys([one, np.zeros(0, np.uint64), other], percent)
            assert np.intersect1d(keys[0], keys[2]).size
            assert not keys[1].size


def test_search_finds_the_groups_of_all_pairs():
    rng = np.random.default_rng(2)
    for percent in (60, 90):
        base = rng.integers(0, 1 << 64, 60, dtype=np.uint64)
        sets = []
        for _ in range(150):
            changed = base.copy()
            places = rng.choice(60, int(rng.integers(0, 25 if percent == 60 else 6)), replace=False)
            changed[places] = rng.integers(0, 1 << 64, len(places), dtype=np.uint64)
            sets.append(np.unique(changed[: int(rng.integers(40, 61))]))
        expected = np.arange(150)
        for i in range(150):
            for j in range(i):
                both = len(np.intersect1d(sets[i], sets[j]))
                if 100 * both >= percent * (len(sets[i]) + len(sets[j]) - both):
                    expected[expected == expected[i]] = expected[j]
        found = linked_groups(sets, percent)
        assert len(set(zip(found.tolist(), expected.tolist(), strict=True))) == len(set(found.tolist())) == len(set(expected.tolist()))
