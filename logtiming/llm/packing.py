"""Best-fit packing of tokenized documents into sequences of a fixed length.

Documents are tokenized whole, and only longer ones than a sequence are cut.  Where a piece goes
depends on its length alone, so the plan is made for the number of pieces of each length: at most
one entry per token of capacity, however many documents there are.

1. Of pieces above a third of the capacity at most two fit together.  Those above half open a
   sequence each, and the fullest take the largest partner that fits (a maximum matching, as
   emptier ones can take any partner that fuller ones can); the rest pair with one another.
2. Smaller pieces, longest first, go where they leave the least room.

The plan says which ranks of each length go to which sequences.  Each piece gets its rank from
its place in the written pieces table, so no length has to be sorted or gathered in one task.

Defined results: a null or empty text is its end marker alone; repeated rows are packed as
documents of their own; other columns are ignored; an empty table gives an empty result.
"""

from __future__ import annotations

import base64
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from logtiming.session import run_folder

CAPACITY = 2048
END_OF_DOCUMENT = 0
#: The tokenizer's added token; its id follows those of the rank file.
ADDED_TOKEN = "<|endoftext|>"
#: Rows of one file that get their ranks together.
RANKED_ROWS = 1 << 16
#: How byte-level BPE cuts text before merging: contractions, letters, digits, other marks, white space.
_PRETOKENS = r"'(?:[sdmt]|ll|ve|re)| ?\p{L}++| ?\p{N}++| ?[^\s\p{L}\p{N}]++|\s++$|\s+(?!\S)|\s"


def read_ranks(path: str) -> dict[bytes, int]:
    """The vocabulary of a byte-level BPE tokenizer: a line per token, in base64, with its id."""
    with open(path, "rb") as file:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, file)}


def tokenized_pieces(docs: DataFrame, tokenizer: str, capacity: int = CAPACITY, keep_ids: bool = True) -> DataFrame:
    """Each document's pieces: doc_id, piece, start, length, ids_crc32 and, if kept, ids.

    ``tokenizer`` is the path of a rank file (see ``read_ranks``), read here and sent along.  The added
    token is one id also inside a text.  The first piece of a long document takes what
    full pieces leave.
    """
    ranks = read_ranks(tokenizer)
    schema = "doc_id bigint, piece int, start bigint, length bigint, ids_crc32 bigint" + ", ids array<int>" * keep_ids
    names = ["doc_id", "piece", "start", "length", "ids_crc32", "ids"][: 5 + keep_ids]
    types = [pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64(), pa.list_(pa.int32())]

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoding = tiktoken.Encoding("documents", pat_str=_PRETOKENS, mergeable_ranks=ranks, special_tokens={ADDED_TOKEN: len(ranks)})
        for batch in batches:
            for part in (batch.slice(at, 500) for at in range(0, len(batch), 500)):
                rows = []
                for doc_id, text in zip(part.column("doc_id").to_pylist(), part.column("text"), strict=True):
                    ids = np.array([*encoding.encode(text.as_py() or "", allowed_special="all"), END_OF_DOCUMENT], dtype="<i4")
                    length = len(ids)
                    edges = [0, *range(length % capacity or capacity, length + 1, capacity)]
                    for piece, (low, high) in enumerate(zip(edges[:-1], edges[1:], strict=True)):
                        own = ids[low:high]
                        rows.append((doc_id, piece, low, high - low, zlib.crc32(own), own if keep_ids else None))
                columns = list(zip(*rows, strict=True)) or [()] * 6
                yield pa.RecordBatch.from_arrays([pa.array(column, kind) for column, kind in zip(columns[: len(names)], types, strict=False)], names=names)

    return docs.select(F.col("doc_id").cast("bigint"), "text").mapInArrow(cut, schema)


def packing_plan(counts: dict[int, int], capacity: int = CAPACITY) -> list[tuple[int, int, int, int, int, int]]:
    """Where pieces go, as (length, first rank, ranks, pieces per sequence, first sequence, offset).

    A row sends ``ranks`` pieces of ``length`` to consecutive sequences.
    """
    left = {length: count for length, count in counts.items() if count > 0}
    #: By free room: groups of like sequences, each (sequences, ((length, times), ...)).
    room: list[list[tuple[int, tuple[tuple[int, int], ...]]]] = [[] for _ in range(capacity + 1)]
    large = sorted((n for n in left if 2 * n > capacity), reverse=True)
    medium = sorted(n for n in left if capacity < 3 * n and 2 * n <= capacity)
    for length in large:
        while left[length]:
            partner = next((n for n in reversed(medium) if n <= capacity - length and left[n]), None)
            times = min(left[length], left[partner]) if partner else left[length]
            left[length] -= times
            if partner:
                left[partner] -= times
            room[capacity - length - (partner or 0)].append((times, ((length, 1), *(((partner, 1),) if partner else ()))))
    waiting = None
    for length in reversed(medium):
        if waiting and left[length]:
            room[capacity - waiting - length].append((1, ((waiting, 1), (length, 1))))
            left[length] -= 1
            waiting = None
        if left[length] > 1:
            room[capacity - 2 * length].append((left[length] // 2, ((length, 2),)))
        waiting = length if left[length] % 2 else waiting
    if waiting:
        room[capacity - waiting].append((1, ((waiting, 1),)))
    for length in sorted((n for n in left if 3 * n <= capacity), reverse=True):
        count = left[length]
        for free in range(length, capacity + 1):
            while count and room[free]:
                sequences, held = room[free].pop()
                times = free // length
                full = min(sequences, count // times)
                rest = count % times if full < sequences else 0
                if full:
                    room[free - times * length].append((full, (*held, (length, times))))
                if rest:
                    room[free - rest * length].append((1, (*held, (length, rest))))
                count -= full * times + rest
                untouched = sequences - full - (rest > 0)
                if untouched:
                    room[free].append((untouched, held))
            if not count:
                break
        times = capacity // length
        if count >= times:
            room[capacity - times * length].append((count // times, ((length, times),)))
        if count % times:
            room[capacity - count % times * length].append((1, ((length, count % times),)))
    plan, ranks, sequence = [], dict.fromkeys(counts, 0), 0
    for groups in room:
        for sequences, held in groups:
            offset = 0
            for length, times in held:
                plan.append((length, ranks[length], sequences * times, times, sequence, offset))
                ranks[length] += sequences * times
                offset += length * times
            sequence += sequences
    return plan


def pack_documents(
    spark: SparkSession, docs: DataFrame, tokenizer: str, capacity: int = CAPACITY, keep_ids: bool = True
) -> DataFrame:
    """Every piece of every document (doc_id, text) with its sequence_id and offset there."""
    path = f"{run_folder(spark, 'packing')}/pieces"
    tokenized_pieces(docs, tokenizer, capacity, keep_ids).write.parquet(path)
    pieces = spark.read.parquet(path)
    counts = {row.length: row["count"] for row in pieces.groupBy("length").count().collect()}
    plan = spark.createDataFrame(
        packing_plan(counts, capacity), "length long, first_rank long, ranks long, times long, first_sequence long, first_offset long"
    )
    placed = pieces.select(
        "*", F.col("_metadata.file_name").alias("file"), F.col("_metadata.row_index").alias("row"),
        F.floor(F.col("_metadata.row_index") / RANKED_ROWS).alias("rows"),
    )
    together = ["length", "file", "rows"]
    before = Window.partitionBy("length").orderBy("file", "rows").rowsBetween(Window.unboundedPreceding, -1)
    earlier = placed.groupBy(*together).count().select(*together, F.coalesce(F.sum("count").over(before), F.lit(0)).alias("earlier"))
    ranked = placed.withColumn("place", F.row_number().over(Window.partitionBy(*together).orderBy("row")) - 1).join(earlier, together)
    ranked = ranked.withColumn("rank", F.col("earlier") + F.col("place"))
    # The plan has a few rows for each length up to the capacity, whatever the number of documents.
    at = F.col("rank") - F.col("first_rank")
    return (
        ranked.join(F.broadcast(plan), "length")
        .where((at >= 0) & (at < F.col("ranks")))
        .select(
            *pieces.columns,
            (F.col("first_sequence") + F.floor(at / F.col("times"))).alias("sequence_id"),
            (F.col("first_offset") + at % F.col("times") * F.col("length")).alias("offset"),
        )
    )
