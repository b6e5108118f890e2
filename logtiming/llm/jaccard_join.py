"""Exact groups of documents whose shingle sets are alike: a set join by T-occurrence search.

Two documents are linked when 100 times their common shingles reach ``percent`` times their union.
No link is missed.

1. Families.  A sorted set of hashes is halved by its leading bits, again and again, down to parts of
   a few shingles.  If two sets reach the similarity, so does one of their halves, and so on down to a
   part whose union is too small to differ at all.  So linked sets have an equal part, and documents
   that share parts form families outside of which there are no links.  Long texts have many parts,
   but each part is one number.
2. Search.  Each family gets an inverted index from shingles to sets.  A set looks for smaller ones that
   share at least T of its shingles (DivideSkip): the longest lists are put aside, the short ones are
   merged and counted, and only sets that could still reach T are probed for in the long lists by
   binary search.  Sets already known to be in one group are not compared again.

A family larger than a block is searched in pairs of blocks, so a task's memory has a bound.  The
number of such pairs grows with the square of the family's blocks.

Defined results: null, empty and blank texts have no shingles and link with nothing; a text of fewer
words than a shingle is one shingle; rows that repeat a ``doc_id`` are documents of their own; a null
``doc_id`` never names a group that has another id.  Other columns are ignored.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logtiming.llm.joins import joined_by_weight, sent_if_small
from logtiming.llm.shingles import mixed, shingle_sets
from logtiming.operators.graph import connected_components
from logtiming.session import run_folder

SHINGLE_WORDS = 3
#: Sets are cut into parts together up to about this many shingles.
TOGETHER = 1 << 20
#: A family is searched in blocks of about this many sets and shingles.
BLOCK_SETS = 4096
BLOCK_SHINGLES = 1 << 22


def _digest(shingles: np.ndarray) -> str | None:
    """128 bits that only equal sets share; null for an empty set."""
    return hashlib.blake2b(shingles.tobytes(), digest_size=16).hexdigest() if len(shingles) else None


def part_keys(sets: list[np.ndarray], percent: int) -> list[np.ndarray]:
    """For each sorted set, keys such that two sets at ``percent`` similarity have one in common.

    A union of up to ``whole`` shingles can't lose one and still reach the similarity, so parts of that
    size must be equal.  A larger union leaves at least ``split`` shingles on both sides, and both are halved.
    """
    whole = -(-100 // (100 - percent)) - 1
    split = -(-percent * (whole + 1) // 100)
    hashes = np.concatenate([*sets, np.zeros(0, np.uint64)])
    ends = np.cumsum([0, *map(len, sets)])
    sums = np.concatenate((np.zeros(1, np.uint64), np.cumsum(mixed(hashes), dtype=np.uint64)))
    low, high, owner = ends[:-1], ends[1:], np.arange(len(sets))
    keys, owners = [np.zeros(0, np.uint64)], [np.zeros(0, np.int64)]
    for depth in range(64):
        size = high - low
        small = (size > 0) & (size <= whole)
        keys.append(mixed(sums[high[small]] - sums[low[small]] + np.uint64(depth)))
        owners.append(owner[small])
        large = size >= split
        if not large.any():
            break
        low, high, owner = low[large], high[large], owner[large]
        ones = np.concatenate(([0], np.cumsum((hashes >> np.uint64(63 - depth)) & np.uint64(1), dtype=np.int64)))
        middle = high - (ones[high] - ones[low])
        low, high, owner = np.concatenate((low, middle)), np.concatenate((middle, high)), np.concatenate((owner, owner))
    found, owned = np.concatenate(keys), np.concatenate(owners)
    order = np.argsort(owned, kind="stable")
    return np.split(found[order], np.searchsorted(owned[order], np.arange(1, len(sets))))


def _in_groups(sets: Iterator[np.ndarray]) -> Iterator[list[np.ndarray]]:
    held, size = [], 0
    for found in sets:
        held.append(found)
        size += len(found)
        if size >= TOGETHER:
            yield held
            held, size = [], 0
    if held:
        yield held


def signatures(docs: DataFrame, percent: int, words: int = SHINGLE_WORDS) -> DataFrame:
    """Per document: its set's size and digest, and the keys of its parts."""

    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            done = 0
            for sets in _in_groups(shingle_sets(batch.column("text"), words)):
                yield pa.RecordBatch.from_arrays(
                    [
                        batch.column("doc_id").slice(done, len(sets)),
                        pa.array([len(found) for found in sets], pa.int64()),
                        pa.array([_digest(found) for found in sets], pa.string()),
                        pa.array([found.view(np.int64) for found in part_keys(sets, percent)], pa.list_(pa.int64())),
                    ],
                    names=["doc_id", "n_shingles", "text_set", "parts"],
                )
                done += len(sets)

    schema = "doc_id bigint, n_shingles bigint, text_set string, parts array<bigint>"
    return docs.select(F.col("doc_id").cast("bigint"), "text").mapInArrow(hashed, schema)


def linked_groups(sets: list[np.ndarray], percent: int) -> np.ndarray:
    """A number per set, equal for sets that links connect, by T-occurrence search within the list."""
    by_size = np.argsort([len(found) for found in sets], kind="stable")
    sizes = np.array([len(sets[i]) for i in by_size])
    ends = np.concatenate(([0], np.cumsum(sizes)))
    shingles, lists = np.unique(np.concatenate([sets[i] for i in by_size]), return_inverse=True)
    count = len(sets)
    # Entry (list, set) as one number: sorted, each list is a stretch that ascends by set.
    entries = np.sort(lists.astype(np.int64) * count + np.repeat(np.arange(count), sizes))
    holders = entries % count
    starts = np.searchsorted(entries, np.arange(len(shingles) + 1) * count)
    lengths = np.diff(starts)
    groups = np.arange(count)
    for asking in range(1, count):
        size = sizes[asking]
        least = np.searchsorted(sizes, -(-percent * size // 100))
        if least >= asking or (groups[least:asking] == groups[asking]).all():
            continue
        needed = -(-percent * (size + sizes[least]) // (100 + percent))
        own = lists[ends[asking] : ends[asking + 1]]
        own = own[np.argsort(lengths[own], kind="stable")]
        aside = int(needed / (1 + 0.01 * np.log2(lengths[own[-1]] + 1)))
        aside = min(aside, needed - 1)
        short, long = own[: size - aside], own[size - aside :]
        times = np.bincount(np.concatenate([holders[starts[i] : starts[i + 1]] for i in short]), minlength=count)
        found = least + np.flatnonzero(times[least:asking] >= needed - aside)
        width = 8
        while True:
            found = found[groups[found] != groups[asking]]
            if not len(found):
                break
            # A few at a time: one link settles all that its group holds.
            now, found = found[:width], found[width:]
            wanted = long[:, None] * count + now
            at = np.minimum(np.searchsorted(entries, wanted), len(entries) - 1)
            common = times[now] + (entries[at] == wanted).sum(axis=0)
            hits = now[(100 + percent) * common >= percent * (size + sizes[now])]
            groups[np.isin(groups, groups[hits])] = groups[asking]
            width *= 2
    result = np.empty(count, dtype=np.int64)
    result[by_size] = groups
    return result


def _sets_of(docs: DataFrame, wanted: DataFrame, words: int) -> DataFrame:
    """``text_set, shingles`` once for each wanted text_set, read from the text of its smallest doc_id."""

    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for found in shingle_sets(batch.column("text"), words):
                yield pa.RecordBatch.from_arrays(
                    [pa.array([_digest(found)], pa.string()), pa.array([found.tobytes()], pa.binary())], names=["text_set", "shingles"]
                )

    rows = docs.select(F.col("doc_id").cast("bigint"), "text")
    ids = sent_if_small(wanted.select("least_id"))
    found = rows.join(ids, rows["doc_id"].eqNullSafe(ids["least_id"]), "left_semi").select("text")
    # Rows may repeat a doc_id with another text, so the set decides.
    return found.mapInArrow(hashed, "text_set string, shingles binary").dropDuplicates(["text_set"])


def _searched(members: DataFrame, percent: int, block_sets: int, block_shingles: int) -> DataFrame:
    """Links ``a, b`` from each set of a family to one that its group is named after."""

    def search(rows: pd.DataFrame) -> pd.DataFrame:
        groups = linked_groups([np.frombuffer(found, dtype=np.uint64) for found in rows["shingles"]], percent)
        names = rows["text_set"].to_numpy()
        _, first, place = np.unique(groups, return_index=True, return_inverse=True)
        found = pd.DataFrame({"a": names, "b": names[first[place]]})
        return found[found["a"] != found["b"]]

    sizes = members.groupBy("family").agg(
        F.ceil(F.greatest(F.count("*") / block_sets, F.sum(F.length("shingles")) / (8 * block_shingles))).cast("int").alias("blocks")
    )
    own = F.pmod(F.xxhash64("text_set"), F.col("blocks")).cast("int")
    others = F.when(F.col("blocks") == 1, F.array(F.lit(0))).otherwise(
        F.array_remove(F.sequence(F.lit(0), F.col("blocks") - 1), F.col("own"))
    )
    return (
        members.join(sizes, "family")
        .withColumn("own", own)
        .withColumn("other", F.explode(others))
        .groupBy("family", F.least("own", "other").alias("one"), F.greatest("own", "other").alias("two"))
        .applyInPandas(search, "a string, b string")
    )


def similar_documents(
    spark: SparkSession,
    docs: DataFrame,
    percent: int = 90,
    words: int = SHINGLE_WORDS,
    block_sets: int = BLOCK_SETS,
    block_shingles: int = BLOCK_SHINGLES,
) -> DataFrame:
    """Per document (doc_id, text): doc_id, n_shingles, component_id and text_set.

    ``component_id`` is the smallest ``doc_id`` that links reach.  ``text_set`` is equal for documents
    with equal shingle sets, null without words.  ``percent`` is between 51 and 99.
    """
    root = run_folder(spark, "jaccard-join")

    def stored(name: str, rows: DataFrame) -> DataFrame:
        rows.write.parquet(f"{root}/{name}")
        return spark.read.schema(rows.schema).parquet(f"{root}/{name}")

    hashed = stored("signatures", signatures(docs, percent, words))
    worded = hashed.where("text_set is not null")
    # A set's short name finds families; its digest decides what is equal.
    parts = worded.select(F.explode("parts").alias("part"), F.xxhash64("text_set").alias("name"))
    shared = stored(
        "shared-parts",
        parts.groupBy("part").agg(F.min("name").alias("least"), F.max("name").alias("most"), F.count("*").alias("rows")).where("least != most"),
    )
    stars = joined_by_weight(parts, shared.select("part", "least", "rows"), "part", "rows").where("name != least").select("name", "least").distinct()
    stars = stored("stars", stars)
    families = connected_components(spark, stars, "name", "least").select(F.col("node").alias("name"), F.col("component").alias("family"))

    classes = worded.groupBy("text_set").agg(F.min("doc_id").alias("least_id")).withColumn("name", F.xxhash64("text_set"))
    related = stored("related", classes.join(families, "name").select("text_set", "least_id", "family"))
    members = stored("sets", _sets_of(docs, related, words).join(related.select("text_set", "family"), "text_set"))
    links = stored("links", _searched(members, percent, block_sets, block_shingles))
    found = connected_components(spark, links, "a", "b").select(F.col("node").alias("text_set"), "component")

    ids = related.join(found, "text_set").groupBy("component").agg(F.min("least_id").alias("component_id"))
    grouped = found.join(ids, "component").select("text_set", "component_id")
    named = classes.join(grouped, "text_set", "left").select("text_set", F.coalesce("component_id", "least_id").alias("component_id"))
    wordless = hashed.where("text_set is null").select("doc_id", "n_shingles", F.col("doc_id").alias("component_id"), "text_set")
    return (
        joined_by_weight(
            worded.select("doc_id", "n_shingles", "text_set"),
            named.join(worded.groupBy("text_set").agg(F.count("*").alias("copies")), "text_set"),
            "text_set",
            "copies",
        )
        .select("doc_id", "n_shingles", "component_id", "text_set")
        .unionByName(wordless)
    )
