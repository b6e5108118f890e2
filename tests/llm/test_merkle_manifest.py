from __future__ import annotations

import hashlib

import pytest
from pyspark.sql import functions as F

from logtiming.llm.merkle_manifest import audit, proof_digest, record_digest


def h(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def record(*values):
    return h(*["-" if v is None else f"{len(str(v).encode())}:{v}" for v in values])


def climb(nodes, arity):
    """Each node's siblings by level, and the top of a tree over digests."""
    proofs = [[] for _ in nodes]
    at = list(range(len(nodes)))
    while len(nodes) > 1:
        runs = [nodes[i : i + arity] for i in range(0, len(nodes), arity)]
        for leaf, place in enumerate(at):
            run = runs[place // arity]
            proofs[leaf].append((run[: place % arity], run[place % arity + 1 :]))
            at[leaf] = place // arity
        nodes = [h(*run) for run in runs]
    return proofs, nodes[0]


def fold(digest, proof):
    for left, right in proof:
        digest = h(*left, digest, *right)
    return digest


def expected(rows, changed, arity=16):
    sources = {}
    for doc_id, source, text in rows:
        sources.setdefault(source, []).append((doc_id is not None, doc_id or 0, record(doc_id, source, text), record(doc_id, source, changed(text))))
    names = sorted(sources, key=lambda s: (s is not None, (s or "").encode()))
    trees = [climb([leaf for *_, leaf, _ in sorted(sources[name])], arity) for name in names]
    above, root = climb([top for _, top in trees], arity)
    out = []
    for name, (proofs, top), over in zip(names, trees, above, strict=True):
        for (known, doc_id, leaf, found), proof in zip(sorted(sources[name]), proofs, strict=True):
            folded = fold(found, proof + over)
            siblings = h(*[d for left, right in proof + over for d in left + right])
            out.append((doc_id if known else None, name, leaf, top, root, siblings, folded, folded == root))
    return sorted(out, key=str)


def got(spark, rows, **options):
    docs = spark.createDataFrame(rows, "doc_id long, source string, text string").selectExpr("*", "1 as place", "'x' as node")
    text = F.when(F.col("text").startswith("Bad"), F.lit("changed")).otherwise(F.col("text"))
    digests = [record_digest(F.col("doc_id"), F.col("source"), column) for column in (F.col("text"), text)]
    found = audit(spark, docs, *digests, **options).withColumn("proof", proof_digest(F.col("left"), F.col("right")))
    columns = ["doc_id", "source", "leaf", "subroot", "root", "proof", "folded_root", "verified"]
    return sorted(map(tuple, found.select(columns).collect()), key=str)


def changed(text):
    return "changed" if text and text.startswith("Bad") else text


@pytest.mark.parametrize(("large", "options"), [(4500, {}), (600, {"block_levels": 1})])
def test_matches_a_tree_built_in_memory(spark, large, options):
    rows = [(7 * i - 900, "large", f"Bad {i}" if i % 5 == 0 else f"text {i}") for i in range(large)]
    rows += [(i, f"s{i % 30}", "ünï" * (i % 4)) for i in range(100)]
    rows += [(2**60 + 1, None, None), (None, None, ""), (3, "", "Bad"), (3, "", "b"), (3, "", "b"), (5, "Ω", "x" * 100_000)]
    assert got(spark, rows, **options) == expected(rows, changed)


def test_one_document_and_none(spark):
    assert got(spark, [(1, "a", "t")]) == expected([(1, "a", "t")], changed)
    assert got(spark, []) == []
