"""Document fingerprints: the k smallest hashes of a text's 5-word shingles (a bottom-k sketch).

A fingerprint is a sorted array of at most ``k`` distinct 64-bit hashes.  The fingerprint of
several texts together comes from their fingerprints alone (``merged``, ``merged_by``), and two
fingerprints estimate resemblance and containment.  With k = 128 the standard error of a
resemblance is at most 0.045.  Sets of up to k shingles are compared exactly.

Words are runs of characters other than ASCII white space, compared as they stand.  A text of
fewer than five words is one shingle.  Null, empty and blank texts have an empty fingerprint, which
is like another empty one (1.0) and unlike any other (0.0).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from logtiming.llm.text_columns import bound, run_hashes

K = 128
SHINGLE_WORDS = 5


def fingerprint(text: Column, k: int = K, size: int = SHINGLE_WORDS) -> Column:
    """The sketch of a whole text."""
    trimmed = F.btrim(F.coalesce(text, F.lit("")), F.lit(" \t\n\x0b\f\r"))
    words = F.split(trimmed, "[ \\t\\n\\x0B\\f\\r]+")
    hashes = bound(F.transform(words, lambda word: F.xxhash64(word)), lambda found: run_hashes(found, size))
    return F.when(trimmed == "", F.array().cast("array<bigint>")).otherwise(
        F.slice(F.sort_array(F.array_distinct(hashes)), 1, k)
    )


def as_text(sketch: Column) -> Column:
    """A fingerprint as one string of 16 hexadecimal digits a hash."""
    return F.array_join(F.transform(sketch, lambda x: F.lpad(F.hex(x), 16, "0")), "")


def merged(one: Column, other: Column, k: int = K) -> Column:
    """The fingerprint of two texts' shingles together."""
    return F.slice(F.sort_array(F.array_union(one, other)), 1, k)


def merged_by(sketches: DataFrame, keys: list[str], sketch: str = "fingerprint", k: int = K) -> DataFrame:
    """One fingerprint per key over any number of rows; no task gathers more than k hashes of a key."""
    hashes = sketches.select(*keys, F.explode(sketch).alias("hash")).distinct()
    smallest = hashes.withColumn("place", F.row_number().over(Window.partitionBy(*keys).orderBy("hash"))).where(F.col("place") <= k)
    return smallest.groupBy(*keys).agg(F.sort_array(F.collect_list("hash")).alias(sketch))


def distinct_shingles(sketch: Column, k: int = K) -> Column:
    """Estimated number of distinct shingles; exact below k."""
    spread = (F.element_at(sketch, -1).cast("double") + F.lit(2.0**63)) / F.lit(2.0**64)
    return F.when(F.size(sketch) < k, F.size(sketch).cast("double")).otherwise((k - 1) / spread)


def resemblance(one: Column, other: Column, k: int = K) -> Column:
    """Estimated Jaccard similarity of two texts' shingle sets, 0 to 1."""
    shared = bound(merged(one, other, k), lambda least: F.size(F.array_intersect(F.array_intersect(least, one), other)) / F.size(least))
    return F.when((F.size(one) == 0) & (F.size(other) == 0), 1.0).when((F.size(one) == 0) | (F.size(other) == 0), 0.0).otherwise(shared)


def containment(inner: Column, outer: Column, k: int = K) -> Column:
    """Estimated share of the inner text's shingles that the outer text has too, 0 to 1."""
    alike = resemblance(inner, outer, k)
    both = alike / (1 + alike) * (distinct_shingles(inner, k) + distinct_shingles(outer, k))
    return F.when(F.size(inner) == 0, 1.0).otherwise(F.least(F.lit(1.0), both / distinct_shingles(inner, k)))
