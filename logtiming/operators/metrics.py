"""Headline metrics per log file: line counts, thread totals, message counts and their winners.

Winners use a per-source ``min`` of a struct whose fields encode the ranking (for example
``(-total, thread)``), an aggregation with a map-side partial step, so a file that holds a
large share of all rows never lands on one task.  Top-k lists use ``row_number`` per source,
which Spark plans with a partial group limit before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def line_count(distinct_lines: DataFrame, files: DataFrame | None = None) -> DataFrame:
    """``source, line_count``: physical lines per file; with ``files``, one row per file (0 when empty).

    ``distinct_lines`` may repeat a ``(source, line_number)``; each counts once.
    """
    counts = distinct_lines.groupBy("source").agg(F.count_distinct("line_number").alias("line_count"))
    if files is None:
        return counts
    return (
        files.select("source")
        .join(counts, "source", "left")
        .select("source", F.coalesce("line_count", F.lit(0)).cast("bigint").alias("line_count"))
    )


def thread_totals(entries: DataFrame) -> DataFrame:
    """``source, thread, entries, total_time_diff_ms`` per thread.

    The gaps of a thread telescope, so their sum is the latest minus the earliest readable
    timestamp (null with fewer than two).  That is a plain aggregation: no window, no sort.
    """
    return entries.groupBy("source", "thread").agg(
        F.count(F.lit(1)).alias("entries"),
        F.when(
            F.count("ts") > 1, F.unix_millis(F.max("ts")) - F.unix_millis(F.min("ts"))
        ).alias("total_time_diff_ms"),
    )


def message_counts(entries: DataFrame) -> DataFrame:
    """``source, message, count``: occurrences of each exact message per file."""
    return entries.groupBy("source", "message").agg(F.count(F.lit(1)).alias("count"))


def top_thread(totals: DataFrame) -> DataFrame:
    """``source, top_thread, top_thread_ms``: the thread with the largest total; ties to the smaller name."""
    best = (
        totals.where(F.col("total_time_diff_ms").isNotNull())
        .groupBy("source")
        .agg(F.min(F.struct((-F.col("total_time_diff_ms")).alias("k"), F.col("thread").alias("t"))).alias("b"))
    )
    return best.select("source", F.col("b.t").alias("top_thread"), (-F.col("b.k")).alias("top_thread_ms"))


def top_message(counts: DataFrame) -> DataFrame:
    """``source, top_message, top_message_count``: the most frequent message; ties to the smaller text."""
    best = counts.groupBy("source").agg(
        F.min(F.struct((-F.col("count")).alias("k"), F.col("message").alias("m"))).alias("b")
    )
    return best.select("source", F.col("b.m").alias("top_message"), (-F.col("b.k")).alias("top_message_count"))


def longest_stall(timed: DataFrame, compat: bool = False) -> DataFrame:
    """``source, stall_line, stall_thread, stall_ms``: the largest single gap and its header's line.

    Ties go to the smaller line number (and, for duplicated entries, the smaller copy).
    """
    fields = [(-F.col("time_diff_ms")).alias("k"), F.col("line_number").alias("n")]
    if compat:
        fields.append(F.col("copy").alias("c"))
    fields.append(F.col("thread").alias("t"))
    best = (
        timed.where(F.col("time_diff_ms").isNotNull())
        .groupBy("source")
        .agg(F.min(F.struct(*fields)).alias("b"))
    )
    return best.select(
        "source",
        F.col("b.n").alias("stall_line"),
        F.col("b.t").alias("stall_thread"),
        (-F.col("b.k")).alias("stall_ms"),
    )


def _top_k(df: DataFrame, k: int, order: list) -> DataFrame:
    rank = F.row_number().over(Window.partitionBy("source").orderBy(*order))
    return df.withColumn("rank", rank).where(F.col("rank") <= k)


def top_threads_k(totals: DataFrame, k: int = 10) -> DataFrame:
    """``source, rank, thread, total_time_diff_ms, entries``: the k threads with the largest totals."""
    ranked = _top_k(
        totals.where(F.col("total_time_diff_ms").isNotNull()),
        k,
        [F.col("total_time_diff_ms").desc(), F.col("thread").asc()],
    )
    return ranked.select("source", F.col("rank").cast("int"), "thread", "total_time_diff_ms", "entries")


def top_messages_k(counts: DataFrame, k: int = 10) -> DataFrame:
    """``source, rank, message, count``: the k most frequent messages of each file."""
    ranked = _top_k(counts, k, [F.col("count").desc(), F.col("message").asc()])
    return ranked.select("source", F.col("rank").cast("int"), "message", "count")


def top_stalls_k(timed: DataFrame, k: int = 10) -> DataFrame:
    """``source, rank, line_number, thread, class_name, class_line, ts, time_diff_ms``: the k longest gaps."""
    ranked = _top_k(
        timed.where(F.col("time_diff_ms").isNotNull()),
        k,
        [F.col("time_diff_ms").desc(), F.col("line_number").asc()],
    )
    return ranked.select(
        "source", F.col("rank").cast("int"), "line_number", "thread", "class_name", "class_line", "ts", "time_diff_ms"
    )


def global_top_stalls(timed: DataFrame, k: int = 100) -> DataFrame:
    """``rank, source, line_number, thread, time_diff_ms``: the k longest gaps over all files."""
    order = [F.col("time_diff_ms").desc(), F.col("source").asc(), F.col("line_number").asc()]
    top = timed.where(F.col("time_diff_ms").isNotNull()).orderBy(*order).limit(k)
    # At most k rows reach this window.
    ranked = top.withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("int"))
    return ranked.select("rank", "source", "line_number", "thread", "time_diff_ms")
