"""A Merkle manifest of a dataset: one root that stands for every document, and a proof for each.

Documents are leaves.  Those of one source, in order of their ids, form a tree of ``ARITY`` children a
node with the source's digest on top.  The sources' digests form the tree that ends in the root.

A parent keeps a copy of its hash state from before each child.  To check a changed child, the state
before its place is resumed with the new digest and the siblings to the right; what stands to the left
is not hashed again.  Hash states can't leave a task, so a task works on a block of ``BLOCK_LEVELS``
levels.  Blocks are built from the leaves up, and then each hands its nodes the siblings on their way
to the root.  No task sees more than a block, however large a source is.

Defined results: a null source is a source of its own and comes first; null ids come first and documents
with equal ids are ordered by their digests; repeated rows are leaves of their own.  An empty table has
no rows and no root.
"""

from __future__ import annotations

import hashlib
from itertools import count

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from logtiming.llm.joins import sent_if_small
from logtiming.session import run_folder

ARITY = 16
#: Levels of the tree that one task builds, here over 4,096 nodes.
BLOCK_LEVELS = 3
HEX_DIGITS = 64

_NODES = "tree string, place bigint, total bigint, node string"
_PATH = "left array<string>, right array<string>, subroot string, folded_root string"


def record_digest(*values: Column) -> Column:
    """SHA-256 of values, each written with its length in bytes so that no two records read alike."""
    texts = [value.cast("string") for value in values]
    sized = [F.coalesce(F.concat(F.octet_length(text).cast("string"), F.lit(":"), text), F.lit("-")) for text in texts]
    return F.sha2(F.concat(*sized), 256)


class _Parent:
    """A run of nodes under one parent: its digest, and the hash states from before each of them."""

    def __init__(self, children: list[bytes]) -> None:
        self.joined, self.before, state = b"".join(children), [], hashlib.sha256()
        for child in children:
            self.before.append(state.copy())
            state.update(child)
        self.digest = state.hexdigest().encode()

    def left(self, slot: int) -> bytes:
        return self.joined[: HEX_DIGITS * slot]

    def right(self, slot: int) -> bytes:
        return self.joined[HEX_DIGITS * (slot + 1) :]


def _resumed(state, child: bytes, right: bytes) -> bytes:
    """The parent's digest with another child, from the state before that child."""
    state = state.copy()
    state.update(child + right)
    return state.hexdigest().encode()


def _levels(nodes: list[bytes], total: int, most: int) -> list[list[_Parent]]:
    """The parents over one block's nodes, level by level; ``total`` counts the tree's nodes beside them."""
    levels = []
    while total > 1 and len(levels) < most:
        levels.append([_Parent(nodes[at : at + ARITY]) for at in range(0, len(nodes), ARITY)])
        nodes, total = [parent.digest for parent in levels[-1]], -(-total // ARITY)
    return levels


def _climbed(rows: pd.DataFrame, block_levels: int) -> pd.DataFrame:
    """A block's topmost node."""
    rows = rows.sort_values("place")
    total, place = int(rows["total"].iloc[0]), int(rows["place"].iloc[0])
    levels = _levels([node.encode() for node in rows["node"]], total, block_levels)
    top = levels[-1][0].digest.decode() if levels else rows["node"].iloc[0]
    block = ARITY**block_levels
    return pd.DataFrame({"tree": rows["tree"].iloc[:1], "place": place // block, "total": -(-total // block), "node": top})


def _descended(rows: pd.DataFrame, above: pd.DataFrame, block_levels: int) -> pd.DataFrame:
    """Each node's siblings on the way to the root, and the root that follows from the digest found for it."""
    rows = rows.sort_values("place")
    levels = _levels([node.encode() for node in rows["node"]], int(rows["total"].iloc[0]), block_levels)
    over = above.iloc[0]
    left_above, right_above = list(over["left"]), list(over["right"])
    states = [(hashlib.sha256(left.encode()), right.encode()) for left, right in zip(left_above, right_above, strict=True)]
    lefts, rights, roots = [], [], []
    for at, digest in enumerate(rows["found"] if "found" in rows else rows["node"]):
        left, right, digest = [], [], digest.encode()
        for parents in levels:
            at, slot = divmod(at, ARITY)
            parent = parents[at]
            left.append(parent.left(slot).decode())
            right.append(parent.right(slot).decode())
            digest = _resumed(parent.before[slot], digest, parent.right(slot))
        for state, beside in states:
            digest = _resumed(state, digest, beside)
        lefts.append(left + left_above)
        rights.append(right + right_above)
        roots.append(digest.decode())
    return rows.assign(left=lefts, right=rights, subroot=over["subroot"], folded_root=roots)


def _placed(rows: DataFrame, order: list[str], path: str) -> DataFrame:
    """The rows, written to ``path``, with their ``place`` from 0 in their tree and the tree's ``total``."""
    ranged = rows.repartitionByRange("tree", *order).sortWithinPartitions("tree", *order)
    ranged.withColumn("part", F.spark_partition_id()).withColumn("row", F.monotonically_increasing_id()).write.parquet(path)
    stored = rows.sparkSession.read.parquet(path)
    parts = stored.groupBy("tree", "part").agg(F.count("*").alias("rows"), F.min("row").alias("first"))
    tree = Window.partitionBy("tree")
    before = F.coalesce(F.sum("rows").over(tree.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    starts = parts.select("tree", "part", (before - F.col("first")).alias("shift"), F.sum("rows").over(tree).alias("total"))
    return stored.join(sent_if_small(starts), ["tree", "part"]).withColumn("place", F.col("row") + F.col("shift")).drop("part", "row", "shift")


def audit(
    spark: SparkSession,
    docs: DataFrame,
    leaf: Column,
    found: Column | None = None,
    key: str = "doc_id",
    source: str = "source",
    block_levels: int = BLOCK_LEVELS,
) -> DataFrame:
    """One row per document with its proof, and whether a digest found for it now leads to the same root.

    ``leaf`` is a document's digest in the manifest, ``found`` the one to check (by default the same).
    Columns: ``key``, ``source``, ``leaf``, ``subroot`` of the source, ``root``, ``left`` and ``right`` (per
    level, the digests of the siblings on that side, joined), ``folded_root`` and ``verified``.
    """
    folder = run_folder(spark, "merkle-manifest")
    steps, block = count(), ARITY**block_levels

    def stored(rows: DataFrame) -> DataFrame:
        path = f"{folder}/{next(steps)}"
        rows.write.parquet(path)
        return spark.read.schema(rows.schema).parquet(path)

    def floors(nodes: DataFrame) -> list[DataFrame]:
        """The nodes, then the topmost nodes of their blocks, and so on until each tree has one left."""
        found, most = [nodes], nodes.agg(F.max("total")).first()[0] or 0
        while most > 1 or len(found) == 1:
            blocks = found[-1].select("tree", "place", "total", "node").groupBy("tree", F.floor(F.col("place") / block))
            found.append(stored(blocks.applyInPandas(lambda rows: _climbed(rows, block_levels), _NODES)))
            most = -(-most // block)
        return found

    def descended(found: list[DataFrame], above: DataFrame) -> DataFrame:
        """The nodes of the lowest floor with their way to the root; ``above`` has it for the topmost ones."""
        for at, nodes in reversed(list(enumerate(found[:-1]))):
            over = above.select("tree", "place", "left", "right", "subroot").groupBy("tree", "place")
            schema = StructType([*nodes.schema.fields, *StructType.fromDDL(_PATH).fields])
            blocks = nodes.groupBy("tree", F.floor(F.col("place") / block)).cogroup(over)
            above = blocks.applyInPandas(lambda rows, above: _descended(rows, above, block_levels), schema)
            above = stored(above) if at else above
        return above

    # Ids travel as text: pandas would turn a column of numbers with nulls into floats.
    named = docs.select(
        F.coalesce(F.concat(F.lit("="), F.col(source)), F.lit("")).alias("tree"),
        F.col(key).alias("key"),
        leaf.alias("node"),
        (leaf if found is None else found).alias("found"),
    )
    by_source = floors(_placed(named, ["key", "node"], f"{folder}/leaves").withColumn("key", F.col("key").cast("string")))
    subroots = by_source[-1].select(F.lit("").alias("tree"), F.col("tree").alias("name"), "node")
    overall = floors(_placed(subroots, ["name"], f"{folder}/subroots"))
    root = overall[-1].first()
    nothing = F.array().cast("array<string>")
    top = overall[-1].select("tree", "place", nothing.alias("left"), nothing.alias("right"), F.lit("").alias("subroot"))
    sources = descended(overall, top).select(
        F.col("name").alias("tree"), F.lit(0).cast("bigint").alias("place"), "left", "right", F.col("node").alias("subroot")
    )
    return descended(by_source, stored(sources)).select(
        F.col("key").cast(docs.schema[key].dataType).alias(key),
        F.when(F.col("tree") != "", F.substring("tree", 2, 1 << 30)).alias(source),
        F.col("node").alias("leaf"),
        "subroot",
        F.lit(root and root["node"]).cast("string").alias("root"),
        "left",
        "right",
        "folded_root",
        (F.col("folded_root") == F.lit(root and root["node"])).alias("verified"),
    )


def proof_digest(left: Column, right: Column) -> Column:
    """SHA-256 of all siblings of a proof, level by level and from left to right."""
    return F.sha2(F.array_join(F.zip_with(left, right, lambda before, after: F.concat(before, after)), ""), 256)
