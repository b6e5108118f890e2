"""Near-duplicate documents by MinHash: one-permutation hashing, densified, banded and starred.

Two documents are linked when their sets of 5-word shingles have a Jaccard similarity of at
least ``similarity``; every link that counts is confirmed on the full sets.

1. Each text is hashed once.  Its distinct shingles fall into ``bands * rows`` bins by their
   leading bits and each bin keeps its smallest hash (one permutation).  An empty bin borrows
   from the first filled bin in an order of its own, so that two similar sets borrow alike.
2. Documents with equal sets form one class, however many copies there are.
3. Classes that agree on a whole band share a bucket.  A bucket yields one edge from its
   smallest class to each other member (a star), never all pairs.
4. A star misses links between two members that are both unlike its centre.  Where a bucket still
   spans several components, the members outside the centre's component are compared with the
   bucket, block by block, on 8-bit sketches of their bins, and only likely pairs are confirmed.

With 30 bands of 6 rows, a pair at similarity 0.85 misses every bucket with probability 7e-7.

Defined results: null, empty and blank texts have no shingles and link with nothing; a text of
fewer than five words is one shingle; rows that repeat a ``doc_id`` are documents of their own
and are linked by text like any others; a null ``doc_id`` never names a component that has another
id.  Other columns are ignored.  An empty table gives an empty result.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logtiming.llm.shingles import mixed, shingle_sets
from logtiming.operators.graph import connected_components
from logtiming.session import run_folder

BANDS = 30
ROWS = 6
#: Members of a bucket are compared in blocks of this many on either side.
BLOCK = 2048
#: Bins of a sketch.  A set with far fewer shingles has nearly all of them in its sketch.
SKETCH_BINS = 512

_SIGNATURES = "doc_id bigint, n_shingles bigint, text_set string, bands array<bigint>, sketch binary"


def _borrow_orders(bins: int) -> np.ndarray:
    """For each bin, the place of every other bin in the order in which it borrows."""
    return np.argsort(np.random.default_rng(20).random((bins, bins)), axis=1).argsort(axis=1).astype(np.int32)


def signature(shingles: np.ndarray, orders: np.ndarray) -> np.ndarray:
    """The smallest hash of each bin of a sorted, non-empty set; empty bins borrow from filled ones."""
    bins = len(orders)
    place = ((shingles >> np.uint64(32)) * np.uint64(bins)) >> np.uint64(32)
    first = np.concatenate(([True], place[1:] != place[:-1]))
    filled = place[first].astype(np.int64)
    values = np.zeros(bins, dtype=np.uint64)
    values[filled] = shingles[first]
    if len(filled) < bins:
        empty = np.ones(bins, dtype=bool)
        empty[filled] = False
        empty = np.flatnonzero(empty)
        values[empty] = values[filled[np.argmin(orders[np.ix_(empty, filled)], axis=1)]]
    return values


def sketched(shingles: np.ndarray) -> bytes:
    """One byte per bin for a sorted, non-empty set: 1 to 254 from its smallest hash, 0 if it is empty."""
    place = ((shingles >> np.uint64(32)) * np.uint64(SKETCH_BINS)) >> np.uint64(32)
    first = np.concatenate(([True], place[1:] != place[:-1]))
    sketch = np.zeros(SKETCH_BINS, dtype=np.uint8)
    sketch[place[first].astype(np.int64)] = mixed(shingles[first]) % np.uint64(254) + np.uint64(1)
    return sketch.tobytes()


def likely(sketch: np.ndarray, size: int, others: np.ndarray, sizes: np.ndarray, percent: int) -> np.ndarray:
    """Places of the ``others`` whose similarity to ``sketch`` may reach ``percent`` per cent.

    The share of equal bins among the filled ones estimates the similarity.  Its variance is
    ``s * (1 - s) * (1 / filled - 1 / union)``: none where every shingle has a bin of its own.
    Four standard deviations and one bin are allowed for, so about 3 in 100,000 links fall short.
    """
    share = percent / 100
    filled = sketch > 0
    equal = np.count_nonzero(others == np.where(filled, sketch, np.uint8(255)), axis=1)
    # A quarter of the wanted share is below every bound used here, and few others reach it.
    near = np.flatnonzero((equal >= share / 4 * filled.sum() - 1) & (100 * np.minimum(sizes, size) >= percent * np.maximum(sizes, size)))
    either = np.count_nonzero((others[near] > 0) | filled, axis=1)
    union = (sizes[near] + size) / (1 + share)
    spread = np.sqrt(share * (1 - share) * np.maximum(1 / either - 1 / union, 0))
    return near[equal[near] >= either * (share - 4 * spread) - 1]


def _digest(shingles: np.ndarray) -> str | None:
    """128 bits that only equal sets share; null for an empty set."""
    if not len(shingles):
        return None
    return np.array([shingles.sum(dtype=np.uint64), mixed(shingles).sum(dtype=np.uint64)]).tobytes().hex()


def signatures(docs: DataFrame, bands: int = BANDS, rows: int = ROWS) -> DataFrame:
    """Per document: its set's size and digest, one key per band, and a sketch."""

    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        orders = _borrow_orders(bands * rows)
        weights = mixed(np.arange(1, bands * rows + 1, dtype=np.uint64)).reshape(bands, rows) | np.uint64(1)
        for batch in batches:
            sizes, digests, keys, sketches = [], [], [], []
            for found in shingle_sets(batch.column("text")):
                sizes.append(len(found))
                if not len(found):
                    digests.append(None)
                    keys.append(None)
                    sketches.append(None)
                    continue
                digests.append(_digest(found))
                values = mixed(signature(found, orders))
                keys.append(mixed((values.reshape(bands, rows) * weights).sum(axis=1, dtype=np.uint64)).view(np.int64))
                sketches.append(sketched(found))
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("doc_id"),
                    pa.array(sizes, pa.int64()),
                    pa.array(digests, pa.string()),
                    pa.array(keys, pa.list_(pa.int64())),
                    pa.array(sketches, pa.binary()),
                ],
                names=["doc_id", "n_shingles", "text_set", "bands", "sketch"],
            )

    return docs.select(F.col("doc_id").cast("bigint"), "text").mapInArrow(hashed, _SIGNATURES)


def _texts_of(docs: DataFrame, wanted: DataFrame) -> DataFrame:
    """One text for each wanted text_set, found by the class's smallest doc_id."""

    def digested(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            digests = [_digest(found) for found in shingle_sets(batch.column("text"))]
            yield pa.RecordBatch.from_arrays([pa.array(digests, pa.string()), batch.column("text")], names=["text_set", "text"])

    rows = docs.select(F.col("doc_id").cast("bigint"), "text")
    found = rows.join(wanted, rows["doc_id"].eqNullSafe(wanted["least_id"]), "left_semi").select("text")
    # Rows may repeat a doc_id with another text, so the set decides.
    return (
        found.mapInArrow(digested, "text_set string, text string")
        .join(wanted, "text_set", "left_semi")
        .groupBy("text_set")
        .agg(F.first("text").alias("text"))
    )


def _confirmed(pairs: DataFrame, texts: DataFrame, percent: int) -> DataFrame:
    """The pairs whose full shingle sets have at least ``percent`` per cent of their union in common."""

    def compared(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keep = []
            for one, other in zip(shingle_sets(batch.column("text")), shingle_sets(batch.column("other_text")), strict=True):
                both = len(np.intersect1d(one, other, assume_unique=True))
                keep.append(100 * both >= percent * (len(one) + len(other) - both))
            yield batch.select(["a", "b"]).filter(pa.array(keep, pa.bool_()))

    sided = pairs.join(texts.select(F.col("text_set").alias("a"), "text"), "a")
    return sided.join(texts.select(F.col("text_set").alias("b"), F.col("text").alias("other_text")), "b").select(
        "a", "b", "text", "other_text"
    ).mapInArrow(compared, "a string, b string")


def _likely_pairs(members: DataFrame, percent: int, block: int) -> DataFrame:
    """Pairs of one bucket in different components whose sketches nearly reach the similarity.

    ``members`` has bucket, text_set, component, centre_component, n_shingles and sketch.  Members
    outside the centre's component meet the whole bucket.  Both sides are dealt into blocks and each
    pair of blocks is one group, so a group's size has a bound however large the bucket is.
    """

    def compared(key: tuple, left: pd.DataFrame, right: pd.DataFrame) -> pd.DataFrame:
        found: list[tuple[str, str]] = []
        if len(left) and len(right):
            others = np.frombuffer(b"".join(right["sketch"]), dtype=np.uint8).reshape(len(right), -1)
            names, groups, sizes = (right[name].to_numpy() for name in ("text_set", "component", "n_shingles"))
            for name, group, size, sketch in zip(left["text_set"], left["component"], left["n_shingles"], left["sketch"], strict=True):
                near = likely(np.frombuffer(sketch, dtype=np.uint8), size, others, sizes, percent)
                found.extend((min(name, other), max(name, other)) for other in names[near[groups[near] != group]])
        return pd.DataFrame(found, columns=["a", "b"])

    outside = members.where("component != centre_component")
    asking_blocks = outside.groupBy("bucket").agg(F.ceil(F.count("*") / block).cast("int").alias("asking_blocks"))
    asked_blocks = members.groupBy("bucket").agg(F.ceil(F.count("*") / block).cast("int").alias("asked_blocks"))
    blocks = asking_blocks.join(asked_blocks, "bucket")

    def dealt(rows: DataFrame, own: str, own_blocks: str, other: str, other_blocks: str) -> DataFrame:
        return (
            rows.join(blocks, "bucket")
            .withColumn(own, F.pmod(F.xxhash64("text_set"), own_blocks).cast("int"))
            .withColumn(other, F.explode(F.sequence(F.lit(0), F.col(other_blocks) - 1)))
            # Fresh aliases keep the two sides of one table apart.
            .select([F.col(c).alias(c) for c in ("bucket", "asking", "asked", "text_set", "component", "n_shingles", "sketch")])
            .groupBy("bucket", "asking", "asked")
        )

    return (
        dealt(outside, "asking", "asking_blocks", "asked", "asked_blocks")
        .cogroup(dealt(members, "asked", "asked_blocks", "asking", "asking_blocks"))
        .applyInPandas(compared, "a string, b string")
        .distinct()
    )


def near_duplicates(
    spark: SparkSession, docs: DataFrame, percent: int = 85, bands: int = BANDS, rows: int = ROWS, block: int = BLOCK
) -> DataFrame:
    """Per document (doc_id, text): doc_id, n_shingles, component_id, kept and text_set.

    ``component_id`` is the smallest ``doc_id`` that links reach, and ``kept`` marks the document
    that bears it.  ``text_set`` is equal for documents with equal shingle sets, null without words.
    """
    root = run_folder(spark, "near-duplicates")

    def stored(name: str, rows_: DataFrame) -> DataFrame:
        rows_.write.parquet(f"{root}/{name}")
        return spark.read.schema(rows_.schema).parquet(f"{root}/{name}")

    hashed = stored("signatures", signatures(docs, bands, rows))
    classes = hashed.where("text_set is not null").groupBy("text_set").agg(F.min("doc_id").alias("least_id"), F.first("bands").alias("bands"))
    places = classes.select("text_set", F.posexplode("bands").alias("band", "value")).select(
        "text_set", F.xxhash64("band", "value").alias("bucket")
    )
    # Only buckets with company go on; their centre is the smallest document's class.
    ids = classes.select("text_set", "least_id")
    shared = places.groupBy("bucket").agg(F.count("*").alias("size")).where("size > 1")
    members = stored("members", places.join(shared, "bucket").join(ids, "text_set"))
    centres = members.groupBy("bucket").agg(F.min(F.struct(F.col("least_id").isNull(), "least_id", "text_set")).alias("c")).select(
        "bucket", F.col("c.text_set").alias("centre")
    )
    starred = members.join(centres, "bucket")
    star = starred.where("text_set != centre").select(
        F.least("text_set", "centre").alias("a"), F.greatest("text_set", "centre").alias("b")
    ).distinct()

    involved = members.select("text_set").distinct()
    texts = stored("texts", _texts_of(docs, ids.join(involved, "text_set", "left_semi")))
    star = stored("star", star)
    links = stored("links", _confirmed(star, texts, percent))
    found = stored("components", connected_components(spark, links, "a", "b"))

    placed = (
        starred.where("size > 2")
        .join(found.select(F.col("node").alias("text_set"), "component"), "text_set", "left")
        .join(found.select(F.col("node").alias("centre"), F.col("component").alias("centre_component")), "centre", "left")
        .select(
            "bucket", "text_set",
            F.coalesce("component", "text_set").alias("component"),
            F.coalesce("centre_component", "centre").alias("centre_component"),
        )
    )
    open_buckets = placed.where("component != centre_component").select("bucket").distinct()
    sketches = hashed.join(involved, "text_set", "left_semi").groupBy("text_set").agg(
        F.first("n_shingles").alias("n_shingles"), F.first("sketch").alias("sketch")
    )
    unsettled = stored("unsettled", placed.join(open_buckets, "bucket", "left_semi").join(sketches, "text_set"))
    more = stored("more", _likely_pairs(unsettled, percent, block).join(star, ["a", "b"], "left_anti"))
    late = stored("late-links", _confirmed(more, texts, percent))
    if not late.isEmpty():
        found = connected_components(spark, links.unionByName(late), "a", "b")

    named = ids.join(found.select(F.col("node").alias("text_set"), "component"), "text_set", "left").withColumn(
        "component", F.coalesce("component", "text_set")
    )
    named = named.join(named.groupBy("component").agg(F.min("least_id").alias("component_id")), "component")
    return (
        hashed.select("doc_id", "n_shingles", "text_set")
        .join(named.select("text_set", "component_id"), "text_set", "left")
        .withColumn("component_id", F.when(F.col("text_set").isNull(), F.col("doc_id")).otherwise(F.col("component_id")))
        .select("doc_id", "n_shingles", "component_id", F.col("doc_id").eqNullSafe(F.col("component_id")).alias("kept"), "text_set")
    )
