"""Benchmark passages inside documents, found by winnowing.

A document is contaminated by an item when it holds any ``window`` consecutive words of it (all
words, for an item with fewer).  Finding them takes two joins:

1. Every 10-word window keeps the smallest hash of its 5-word runs (winnowing).  Equal windows keep
   equal hashes, so a document without any hash of the benchmark holds none of its windows.  This
   leaves few documents, and each sends only its distinct hashes.
2. In those documents every window is matched in full with the items' windows.  Overlapping
   matches extend one another, so each word inside any of them is counted once.

Words are runs of digits, letters a-z and non-ASCII characters, after lower-casing A-Z.

Defined results: null texts and texts without words hit nothing; repeated documents each get their
row; items with equal text all count, and repeated rows of one item count once; items with a null
id are passed over; an empty benchmark hits nothing; other columns are ignored.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from logtiming.llm.joins import SENT_ROWS, sent_if_small
from logtiming.llm.text_columns import bound, lowered_ascii, run_hashes
from logtiming.session import run_folder

WINDOW = 10

# A-Z count as letters, so that words can be counted without lower-casing first.
_BETWEEN_WORDS = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"


def words_of(text: Column) -> Column:
    return F.array_remove(F.split(text, _BETWEEN_WORDS), "")


def _word_hashes(text: Column) -> Column:
    return F.transform(words_of(lowered_ascii(text)), lambda word: F.xxhash64(word))


def _winnowed(hashes: Column, window: int) -> Column:
    """The smallest hash of the half-length runs in each window, once each."""
    size = (window + 1) // 2
    kept = window - size

    def least(runs: Column) -> Column:
        return F.transform(runs, lambda first, at: F.least(first, *[F.get(runs, at + k) for k in range(1, kept + 1)]))

    # The last runs start windows that go past the end; their minima are of shorter windows, and harmless.
    return F.array_distinct(bound(run_hashes(hashes, size), least))


def _item_windows(benchmark: DataFrame, window: int) -> DataFrame:
    """item_id, n_words, hashes of the item's words, and the length and hash of each window."""
    items = benchmark.where("item_id is not null").select(F.col("item_id").cast("string").alias("item_id"), _word_hashes(F.col("text")).alias("hashes"))
    items = items.where(F.size("hashes") > 0).withColumn("length", F.least(F.size("hashes"), F.lit(window)))
    return items.select("item_id", "length", "hashes", F.explode(run_hashes(F.col("hashes"), window)).alias("window_hash")).distinct()


def contamination(
    spark: SparkSession, docs: DataFrame, benchmark: DataFrame, window: int = WINDOW, sent_rows: int = SENT_ROWS
) -> DataFrame:
    """Per document (doc_id, text): doc_id, n_words, n_hit, n_items, items_sha256 and contaminated."""
    root = run_folder(spark, "decontamination")
    _item_windows(benchmark, window).write.parquet(f"{root}/windows")
    windows = spark.read.parquet(f"{root}/windows")
    lengths = sorted(row.length for row in windows.select("length").distinct().collect()) or [window]

    # Equal texts have equal results, so a document is known by its id and its text's hash.
    docs = docs.select("doc_id", "text", F.xxhash64("text").alias("text_hash"))
    key = ["doc_id", "text_hash"]
    long_hashes = windows.where(F.col("length") == window).select(F.explode(_winnowed(F.col("hashes"), window)).alias("hash"))
    short_hashes = windows.where(F.col("length") < window).select(F.col("window_hash").alias("hash"))
    wanted = sent_if_small(long_hashes.unionByName(short_hashes).distinct(), sent_rows)
    # Items shorter than a window are looked for at their own lengths, of which there are few.
    asked = docs.select(*key, _word_hashes(F.col("text")).alias("hashes")).where(F.size("hashes") > 0)
    fingerprints = _winnowed(F.col("hashes"), window)
    for length in lengths:
        if length < window:
            fingerprints = F.array_union(fingerprints, run_hashes(F.col("hashes"), length))
    suspects = asked.select(*key, F.explode(fingerprints).alias("hash")).join(wanted, "hash", "left_semi").select(key).distinct()
    suspects.write.parquet(f"{root}/suspects")
    suspects = spark.read.parquet(f"{root}/suspects")

    same = [docs[name].eqNullSafe(suspects[name]) for name in key]
    suspected = docs.join(sent_if_small(suspects, sent_rows), same, "left_semi").distinct()
    runs = F.array(*[F.struct(F.lit(n).alias("length"), run_hashes(F.col("hashes"), n).alias("runs")) for n in lengths])
    places = (
        suspected.select(*key, _word_hashes(F.col("text")).alias("hashes"))
        .select(*key, F.size("hashes").alias("n_words"), F.explode(runs).alias("run"))
        .where("n_words >= run.length")
        .select(*key, F.col("run.length").alias("length"), F.posexplode("run.runs").alias("place", "window_hash"))
    )
    by_window = windows.groupBy("length", "window_hash").agg(F.collect_set("item_id").alias("items"))
    hits = places.join(sent_if_small(by_window, sent_rows), ["length", "window_hash"])
    found = hits.groupBy(*key).agg(
        F.sort_array(F.collect_set(F.struct("place", "length"))).alias("places"),
        F.sort_array(F.array_distinct(F.flatten(F.collect_set("items")))).alias("items"),
    )
    found = found.select(
        *key,
        _covered(F.col("places")).alias("n_hit"),
        F.size("items").cast("bigint").alias("n_items"),
        F.array_join("items", ",").alias("items"),
    )
    return (
        docs.select(*key, F.coalesce(F.size(words_of(F.col("text"))), F.lit(0)).cast("bigint").alias("n_words"))
        .alias("d")
        .join(found.alias("f"), [F.col(f"d.{name}").eqNullSafe(F.col(f"f.{name}")) for name in key], "left")
        .select(
            "d.doc_id",
            F.greatest("n_words", F.lit(0)).alias("n_words"),
            F.coalesce("n_hit", F.lit(0)).cast("bigint").alias("n_hit"),
            F.coalesce("n_items", F.lit(0)).cast("bigint").alias("n_items"),
            F.sha2(F.coalesce("items", F.lit("")), 256).alias("items_sha256"),
            (F.coalesce("n_hit", F.lit(0)) > 0).alias("contaminated"),
        )
    )


def _covered(places: Column) -> Column:
    """Words inside at least one (place, length), sorted by place."""
    start = F.struct(F.lit(0).alias("end"), F.lit(0).alias("total"))

    def extended(state: Column, hit: Column) -> Column:
        end = F.greatest(state["end"], hit["place"] + hit["length"])
        return F.struct(end.alias("end"), (state["total"] + end - F.greatest(state["end"], hit["place"])).alias("total"))

    return F.aggregate(places, start, extended, lambda state: state["total"])
