"""The prefix trie of conversations: which openings they share, and what sharing them would save.

A node is a distinct sequence of first turns.  Its members are the conversations that begin with it.
Every conversation begins with the root, which has no turns.

1. Each turn is reduced to a digest and a length where it is read; texts never travel.
2. A conversation is read in order and cut into blocks of ``BLOCK_TURNS`` turns.  A block's key is a hash
   of all turns up to its end, so equal keys mean equal beginnings.
3. Conversations are grouped by block keys first.  Turn boundaries are grouped only below a point where
   different blocks follow each other's place; a block without siblings becomes a chain of nodes as it is.
4. Totals over subtrees need no walk down the trie.  A conversation is the smallest member of the last
   nodes on its path only, from some depth on.  What a node's subtree saves is the characters that its
   members hold above those depths, and its leaves are the members that are smallest at a childless
   node.  Both are sums over members.

No step gathers a node's members in one task: counts are combined before they are shuffled, and the
digest of members is fed with their ids in order, one stretch at a time.

Defined results: turns are ordered by ``turn``, null first, equal ones by content; a null role or text is
empty; rows without a ``conv_id`` belong to no conversation; repeated rows are turns of their own.  Other
columns are ignored.  Without conversations there are no nodes, not even a root.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logtiming.llm.joins import joined_by_weight
from logtiming.session import run_folder

BLOCK_TURNS = 4
#: Ids are written out together for each stretch of this many consecutive numbers.
ID_STRETCH = 1 << 14

#: ``chars`` are the code points of the node's last text, ``upto`` those of all its texts.
_MARK = "struct<node: binary, parent: binary, depth: bigint, chars: bigint, upto: bigint>"
_BLOCKS = f"conv_id bigint, before binary, block binary, last boolean, marks array<{_MARK}>"


def _blocks(turns: DataFrame, conversations: DataFrame, block_turns: int) -> DataFrame:
    """Each conversation's blocks; the first begins with the root."""

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        conv_id, before, marks = None, b"", []

        def block(last: bool) -> tuple:
            return conv_id, before, marks[-1]["node"], last, marks

        for batch in batches:
            done = []
            for found, content, chars in zip(batch["conv_id"], batch["content"], batch["chars"], strict=True):
                if found != conv_id:
                    if conv_id is not None:
                        done.append(block(True))
                    conv_id, before = found, b""
                    marks = [{"node": b"root", "parent": None, "depth": 0, "chars": 0, "upto": 0}]
                if content is None:
                    continue
                top = marks[-1]
                if top["depth"] and top["depth"] % block_turns == 0:
                    done.append(block(False))
                    before, marks = top["node"], []
                node = hashlib.blake2b(top["node"] + bytes(content), digest_size=16).digest()
                chars = int(chars)
                marks.append({"node": node, "parent": top["node"], "depth": top["depth"] + 1, "chars": chars, "upto": top["upto"] + chars})
            yield pd.DataFrame(done, columns=["conv_id", "before", "block", "last", "marks"])
        if conv_id is not None:
            yield pd.DataFrame([block(True)], columns=["conv_id", "before", "block", "last", "marks"])

    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    content = F.unhex(F.sha2(F.concat(F.octet_length(role).cast("string"), F.lit(":"), role, text), 256))
    said = turns.select(F.col("conv_id").cast("bigint"), F.col("turn").cast("bigint"), content.alias("content"), F.length(text).cast("bigint").alias("chars"))
    named = conversations.select(
        F.col("conv_id").cast("bigint"), F.lit(None).cast("bigint").alias("turn"), F.lit(None).cast("binary").alias("content"), F.lit(0).cast("bigint").alias("chars")
    )
    return (
        said.unionByName(named)
        .where("conv_id is not null")
        .repartition("conv_id")
        .sortWithinPartitions("conv_id", F.asc_nulls_first("turn"), "content")
        .mapInPandas(cut, _BLOCKS)
    )


def _id_digests(ends: DataFrame) -> DataFrame:
    """``node, ends_sha256``: the digest of each node's ids, in ascending order and joined by commas."""

    def digested(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        node, state = None, None
        for batch in batches:
            done = []
            for found, ids in zip(batch["node"], batch["ids"], strict=True):
                if found == node:
                    state.update(b",")
                else:
                    if node is not None:
                        done.append((node, state.hexdigest()))
                    node, state = found, hashlib.sha256()
                state.update(ids.encode())
            yield pd.DataFrame(done, columns=["node", "ends_sha256"])
        if node is not None:
            yield pd.DataFrame([(node, state.hexdigest())], columns=["node", "ends_sha256"])

    ids = F.transform(F.sort_array(F.collect_list("conv_id")), lambda x: x.cast("string"))
    stretches = ends.groupBy("node", F.floor(F.col("conv_id") / ID_STRETCH).alias("stretch")).agg(F.array_join(ids, ",").alias("ids"))
    return stretches.repartition("node").sortWithinPartitions("node", "stretch").select("node", "ids").mapInPandas(
        digested, "node binary, ends_sha256 string"
    )


def prefix_trie(spark: SparkSession, turns: DataFrame, conversations: DataFrame | None = None, block_turns: int = BLOCK_TURNS) -> DataFrame:
    """One row per node for turns (conv_id, turn, role, text).

    ``conversations`` lists ids of conversations that may have no turns.  Columns: ``conv_id``, the smallest
    member; ``depth``; ``parent_conv_id``, the parent's conv_id; ``n_convs``, members; ``n_children``;
    ``n_leaves``, childless nodes in the subtree; ``saved_tokens``, the code points of texts that members need not
    repeat in the subtree; ``ends_sha256`` of the ids of members that end here; ``node`` and ``parent`` keys.
    """
    root = run_folder(spark, "conversation-trie")

    def stored(name: str, rows: DataFrame) -> DataFrame:
        rows.write.parquet(f"{root}/{name}")
        return spark.read.schema(rows.schema).parquet(f"{root}/{name}")

    listed = turns.select("conv_id").limit(0) if conversations is None else conversations.select("conv_id")
    blocks = stored("blocks", _blocks(turns, listed, block_turns))

    distinct = blocks.groupBy("before", "block").agg(
        F.count("*").alias("n_convs"), F.min("conv_id").alias("conv_id"), F.first("marks").alias("marks")
    )
    distinct = stored("distinct-blocks", distinct)
    only = distinct.groupBy("before").agg(F.count("*").alias("siblings"), F.min("block").alias("block")).where("siblings = 1").select("block")
    straight = distinct.join(only, "block", "left_semi").select(F.explode("marks").alias("mark"), "n_convs", "conv_id").select("mark.*", "n_convs", "conv_id")
    forked = (
        distinct.join(only, "block", "left_anti")
        .select(F.explode("marks").alias("mark"), "n_convs", "conv_id")
        .groupBy("mark.node", "mark.parent", "mark.depth", "mark.chars", "mark.upto")
        .agg(F.sum("n_convs").alias("n_convs"), F.min("conv_id").alias("conv_id"))
    )
    found = stored("nodes", straight.unionByName(forked))
    children = found.where("parent is not null").groupBy(F.col("parent").alias("node")).agg(F.count("*").alias("n_children"))
    nodes = stored("families", found.join(children, "node", "left").withColumn("n_children", F.coalesce("n_children", F.lit(0))))

    # Characters that a conversation holds above the first node whose smallest member it is.
    smallest = nodes.groupBy("conv_id").agg(
        F.min_by(F.col("upto") - F.col("chars"), "depth").alias("above"), F.max(F.when(F.col("n_children") == 0, 1).otherwise(0)).alias("leaf")
    )
    ends = blocks.where("last").select("conv_id", F.element_at("marks", -1).alias("end"))
    shares = ends.join(smallest, "conv_id", "left").select(
        "conv_id", F.coalesce("above", "end.upto").alias("above"), F.coalesce("leaf", F.lit(0)).alias("leaf")
    )
    mark_saves = F.greatest(F.col("above") - F.col("mark.upto") + F.col("mark.chars"), F.lit(0))
    totals = (
        blocks.join(shares, "conv_id")
        .select(F.explode("marks").alias("mark"), "above", "leaf")
        .select("mark.node", mark_saves.alias("saved"), "leaf")
        .where("saved > 0 or leaf > 0")
        .groupBy("node")
        .agg(F.sum("saved").alias("saved_tokens"), F.sum("leaf").alias("n_leaves"))
    )
    parents = nodes.where("n_children > 0").select(F.col("node").alias("parent"), F.col("conv_id").alias("parent_conv_id"), "n_children")
    above = joined_by_weight(nodes.where("parent is not null").select("node", "parent"), parents, "parent", "n_children").select("node", "parent_conv_id")
    return (
        nodes.join(above, "node", "left")
        .join(totals, "node", "left")
        .join(_id_digests(ends.select("conv_id", "end.node")), "node", "left")
        .select(
            "conv_id", "depth", "parent_conv_id", "n_convs", "n_children",
            F.coalesce("n_leaves", F.lit(0)).cast("bigint").alias("n_leaves"),
            F.coalesce("saved_tokens", F.lit(0)).cast("bigint").alias("saved_tokens"),
            F.coalesce("ends_sha256", F.sha2(F.lit("").cast("binary"), 256)).alias("ends_sha256"),
            F.hex("node").alias("node"), F.hex("parent").alias("parent"),
        )
    )
