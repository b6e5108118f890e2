"""Order-dependent values per key that stay spread out when one key holds most rows.

A window partitioned by a key alone sorts all of that key's rows on one task.  These
helpers partition by the key plus a ``bucket`` column that grows with the ordering (a time
or line-number bucket), compute the value inside each bucket, and fix up the start of each
bucket from a small table with one row per non-empty bucket.

The input is read twice (once for the rows, once for the per-bucket table); persist it
first when it is expensive to recompute.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def from_neighbour(
    buckets: DataFrame, keys: list[str], bucket: str, value: str, step: Callable[[str], Column], name: str, span: int = 3600
) -> DataFrame:
    """``keys, bucket, name``: ``value`` of the key's next (``F.lead``) or previous (``F.lag``) bucket.

    ``buckets`` has one row per key and non-empty bucket.  A busy key has so many of them that they
    are split once more: the window runs within ``span`` buckets, and a table with one row per span
    links each span's edge to its neighbour.
    """
    edge = F.min_by if step is F.lead else F.max_by
    spans = buckets.select(*keys, F.col(bucket), F.col(value).alias("_value"), F.floor(F.col(bucket) / span).alias("_span"))
    edges = spans.groupBy(*keys, "_span").agg(edge("_value", bucket).alias("_edge"))
    carry = edges.select(*keys, "_span", step("_edge").over(Window.partitionBy(*keys).orderBy("_span")).alias("_beyond"))
    within = step("_value").over(Window.partitionBy(*keys, "_span").orderBy(bucket))
    return (
        spans.withColumn("_near", within)
        .join(carry, [*keys, "_span"], "left")
        .select(*keys, bucket, F.coalesce("_near", "_beyond").alias(name))
    )


def previous_in_order(df: DataFrame, keys: list[str], bucket: str, order: list[str], payload: Column) -> DataFrame:
    """Add ``prev``: ``payload`` of the row before each row in ``order`` within its key.

    ``bucket`` must not decrease along ``order`` within a key.  The first row of a key gets
    a null ``prev``.
    """
    in_bucket = Window.partitionBy(*keys, bucket).orderBy(*order)
    local = df.withColumn("_prev_here", F.lag(payload).over(in_bucket))
    ranked = F.struct(*[F.col(c) for c in order], payload.alias("_payload"))
    last = df.groupBy(*keys, bucket).agg(F.max(ranked)["_payload"].alias("_last"))
    carry = from_neighbour(last, keys, bucket, "_last", F.lag, "_carry")
    return (
        local.join(carry, [*keys, bucket], "left")
        .withColumn("prev", F.coalesce(F.col("_prev_here"), F.col("_carry")))
        .drop("_prev_here", "_carry")
    )


def _over_earlier(
    buckets: DataFrame,
    keys: list[str],
    bucket: str,
    value: str,
    total: Callable[[str], Column],
    merge: Callable[[Column, Column], Column],
    name: str,
    span: int,
) -> DataFrame:
    """``keys, bucket, name``: the ``total`` of ``value`` over the key's earlier buckets.

    ``buckets`` has one row per key and non-empty bucket.  Totals run in two layers, within ``span``
    buckets and over whole spans, and ``merge`` puts the two together; either may be null.
    """
    spans = buckets.withColumn("_span", F.floor(F.col(bucket) / span))
    wholes = spans.groupBy(*keys, "_span").agg(total(value).alias("_whole"))
    upto = (Window.unboundedPreceding, -1)
    above = wholes.select(*keys, "_span", total("_whole").over(Window.partitionBy(*keys).orderBy("_span").rowsBetween(*upto)).alias("_above"))
    within = total(value).over(Window.partitionBy(*keys, "_span").orderBy(bucket).rowsBetween(*upto))
    return (
        spans.withColumn("_within", within)
        .join(above, [*keys, "_span"], "left")
        .select(*keys, bucket, merge(F.col("_within"), F.col("_above")).alias(name))
    )


def count_before(df: DataFrame, keys: list[str], bucket: str, order: list[str], flag: Column, span: int = 3600) -> DataFrame:
    """Add ``before``: how many earlier rows of the key (in ``order``) have ``flag`` true."""
    in_bucket = Window.partitionBy(*keys, bucket).orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    as_count = F.when(flag, F.lit(1)).otherwise(F.lit(0)).cast("bigint")
    local = df.withColumn("_here", F.coalesce(F.sum(as_count).over(in_bucket), F.lit(0)))
    totals = df.groupBy(*keys, bucket).agg(F.sum(as_count).alias("_n"))
    none = F.lit(0)
    carry = _over_earlier(
        totals, keys, bucket, "_n", F.sum, lambda a, b: F.coalesce(a, none) + F.coalesce(b, none), "_carry", span
    )
    return (
        local.join(carry, [*keys, bucket], "left")
        .withColumn("before", F.col("_here") + F.col("_carry"))
        .drop("_here", "_carry")
    )


def greatest_before(df: DataFrame, keys: list[str], bucket: str, order: list[str], value: str, span: int = 3600) -> DataFrame:
    """Add ``greatest``: the greatest ``value`` of the key's earlier rows in ``order``, null for the first."""
    in_bucket = Window.partitionBy(*keys, bucket).orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    tops = df.groupBy(*keys, bucket).agg(F.max(value).alias("_top"))
    carry = _over_earlier(tops, keys, bucket, "_top", F.max, F.greatest, "_carry", span)
    return (
        df.withColumn("_here", F.max(value).over(in_bucket))
        .join(carry, [*keys, bucket], "left")
        .withColumn("greatest", F.greatest("_here", "_carry"))
        .drop("_here", "_carry")
    )


def order_statistics(values: DataFrame, keys: list[str], value: str, ranks: dict[str, Callable[[Column], Column]]) -> DataFrame:
    """Per key: its number of rows ``n``, and for each name the value at a 1-based rank that depends on ``n``.

    ``values`` has one row per key and distinct ``value`` (whole and not negative) with its count ``c``.
    Values are first counted in ranges, then only the ranges that hold a wanted rank are sorted.  A
    range holds the values of one whole square root, so neither a key's ranges nor the values of
    a range outnumber twice the square root of its greatest value.
    """
    ranged = values.withColumn("_range", F.floor(F.sqrt(value)))
    ranges = ranged.groupBy(*keys, "_range").agg(F.sum("c").alias("_in"))
    upto = Window.partitionBy(*keys).orderBy("_range").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    counted = ranges.withColumn("_upto", F.sum("_in").over(upto)).withColumn("n", F.sum("_in").over(Window.partitionBy(*keys)))
    below = F.col("_upto") - F.col("_in")
    wanted = F.lit(False)
    for rank in ranks.values():
        wanted = wanted | ((below < rank(F.col("n"))) & (F.col("_upto") >= rank(F.col("n"))))
    held = counted.where(wanted).select(*keys, "_range", "n", below.alias("_below"))
    within = Window.partitionBy(*keys, "_range").orderBy(value).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    placed = ranged.join(held, [*keys, "_range"]).withColumn("_place", F.col("_below") + F.sum("c").over(within))
    return placed.groupBy(*keys).agg(
        F.first("n").alias("n"),
        *[F.min(F.when(F.col("_place") >= rank(F.col("n")), F.col(value))).alias(name) for name, rank in ranks.items()],
    )


def middle(n: Column) -> Column:
    """The rank of the lower median: half of ``n``, rounded up."""
    return F.floor((n + 1) / 2)


def time_slot(ts: Column, seconds: int = 600) -> Column:
    """A bucket of ``seconds`` that grows with time."""
    return F.floor(F.unix_seconds(ts) / seconds)


def latest_at_or_before(
    events: DataFrame,
    probes: DataFrame,
    key: str,
    time: str,
    probe_id: str,
    tie: str,
    payload: Column,
    bucket_ms: int = 3_600_000,
) -> DataFrame:
    """As-of lookup: ``probe_id, match`` with ``payload`` of the latest event at or before each probe.

    Events match on ``key`` and have ``time`` at or before the probe's; among events with
    equal time the largest ``tie`` wins.  ``match`` is null when no event qualifies.  Both
    sides are bucketed by ``time``: each probe first looks in its own bucket, then takes the
    latest event of any earlier bucket from a small table of per-bucket maxima, so a key
    with most of the rows still spreads over many tasks.
    """
    bucket = F.floor(F.unix_millis(F.col(time)) / F.lit(bucket_ms)).cast("bigint")
    ev = events.select(
        F.col(key).alias("_k"),
        bucket.alias("_b"),
        F.struct(F.col(time).alias("t"), F.col(tie).alias("tie"), payload.alias("p")).alias("_ev"),
    )
    pr = probes.select(F.col(key).alias("_k"), bucket.alias("_b"), F.col(time).alias("_t"), F.col(probe_id))
    both = ev.select(
        "_k", "_b", F.col("_ev.t").alias("_t"), F.lit(0).alias("_side"), "_ev", F.lit(None).cast(
            probes.schema[probe_id].dataType
        ).alias(probe_id)
    ).unionByName(pr.select("_k", "_b", "_t", F.lit(1).alias("_side"), F.lit(None).alias("_ev"), probe_id)
                  .withColumn("_ev", F.lit(None).cast(ev.schema["_ev"].dataType)))
    running = (
        Window.partitionBy("_k", "_b")
        .orderBy("_t", "_side")
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    local = both.withColumn("_here", F.max("_ev").over(running)).where(F.col("_side") == 1)

    # Latest event of any strictly earlier bucket, for every bucket that holds a probe.
    last = ev.groupBy("_k", "_b").agg(F.max("_ev").alias("_ev"))
    probe_buckets = pr.select("_k", "_b").distinct().withColumn("_ev", F.lit(None).cast(ev.schema["_ev"].dataType))
    earlier = Window.partitionBy("_k").orderBy("_b", "_side").rowsBetween(Window.unboundedPreceding, -1)
    carry = (
        last.withColumn("_side", F.lit(1))
        .unionByName(probe_buckets.withColumn("_side", F.lit(0)))
        .withColumn("_carry", F.max("_ev").over(earlier))
        .where(F.col("_side") == 0)
        .select("_k", "_b", "_carry")
    )
    found = local.join(carry, ["_k", "_b"], "left")
    return found.select(probe_id, F.coalesce(F.col("_here"), F.col("_carry"))["p"].alias("match"))
