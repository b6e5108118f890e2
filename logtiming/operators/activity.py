"""Views of thread, file and account activity built on entries and timed entries.

All are aggregations with a map-side partial step or windows over bounded groups, so none
of them puts one large file, thread or message on a single task; see each docstring for the
exceptions and why they are bounded.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from logtiming.functions.fields import trim_control
from logtiming.functions.times import HOUR_MS, MINUTE_MS, floor_millis_between, longer_than, millis_between, truncate_utc
from logtiming.operators.ordered import count_before, order_statistics, previous_in_order

ERROR = "ERROR"


def _is(col: Column) -> Column:
    """A boolean as a 0/1 count."""
    return F.when(col, F.lit(1)).otherwise(F.lit(0)).cast("bigint")


def _has_trace(message: Column) -> Column:
    return message.contains("\n")


def thread_spans(entries: DataFrame) -> DataFrame:
    """``source, thread, first_ts, last_ts, span_ms, entries, bad_ts_entries`` per thread."""
    return entries.groupBy("source", "thread").agg(
        F.min("ts").alias("first_ts"),
        F.max("ts").alias("last_ts"),
        F.when(F.count("ts") > 1, millis_between(F.max("ts"), F.min("ts"))).alias("span_ms"),
        F.count(F.lit(1)).alias("entries"),
        F.sum(_is(F.col("ts").isNull())).alias("bad_ts_entries"),
    )


def thread_lifecycle(entries: DataFrame) -> DataFrame:
    """``source, thread, first_line, last_line, first_ts, last_ts, entries, errors, levels`` per thread."""
    return entries.groupBy("source", "thread").agg(
        F.min("line_number").alias("first_line"),
        F.max("line_number").alias("last_line"),
        F.min("ts").alias("first_ts"),
        F.max("ts").alias("last_ts"),
        F.count(F.lit(1)).alias("entries"),
        F.sum(_is(F.col("log_level") == ERROR)).alias("errors"),
        F.count_distinct("log_level").alias("levels"),
    )


def level_counts(entries: DataFrame) -> DataFrame:
    """``source, log_level, entries, with_trace``: entries per level, and how many carry a stack trace."""
    return entries.groupBy("source", "log_level").agg(
        F.count(F.lit(1)).alias("entries"), F.sum(_is(_has_trace(F.col("message")))).alias("with_trace")
    )


def class_line_hotspots(timed: DataFrame) -> DataFrame:
    """``class_name, class_line, entries, gaps, total_gap_ms, max_gap_ms, sources`` per code location."""
    return timed.groupBy("class_name", "class_line").agg(
        F.count(F.lit(1)).alias("entries"),
        F.count("time_diff_ms").alias("gaps"),
        F.sum("time_diff_ms").alias("total_gap_ms"),
        F.max("time_diff_ms").alias("max_gap_ms"),
        F.count_distinct("source").alias("sources"),
    )


def stall_transitions(timed: DataFrame) -> DataFrame:
    """``from_class, from_line, to_class, to_line, transitions, total_ms, max_ms``.

    Each gap links an entry's code location to its thread successor's; ``timed`` carries the
    successor in ``next``.
    """
    return (
        timed.where(F.col("time_diff_ms").isNotNull())
        .groupBy(
            F.col("class_name").alias("from_class"),
            F.col("class_line").alias("from_line"),
            F.col("next.class_name").alias("to_class"),
            F.col("next.class_line").alias("to_line"),
        )
        .agg(
            F.count(F.lit(1)).alias("transitions"),
            F.sum("time_diff_ms").alias("total_ms"),
            F.max("time_diff_ms").alias("max_ms"),
        )
    )


def out_of_order_entries(entries: DataFrame, bucket_lines: int = 100_000) -> DataFrame:
    """Entries whose timestamp is earlier than that of the thread's previous entry in file order.

    Columns ``source, line_number, thread, ts, prev_line, prev_ts, behind_ms``.  The file
    order window runs per block of ``bucket_lines`` line numbers of a thread.
    """
    readable = entries.where(F.col("ts").isNotNull()).select(
        "source",
        "thread",
        "line_number",
        "ts",
        F.floor(F.col("line_number") / F.lit(bucket_lines)).cast("bigint").alias("lb"),
    )
    payload = F.struct(F.col("line_number").alias("line_number"), F.col("ts").alias("ts"))
    linked = previous_in_order(readable, ["source", "thread"], "lb", ["line_number"], payload)
    return linked.where(F.col("ts") < F.col("prev.ts")).select(
        "source",
        "line_number",
        "thread",
        "ts",
        F.col("prev.line_number").alias("prev_line"),
        F.col("prev.ts").alias("prev_ts"),
        millis_between(F.col("prev.ts"), F.col("ts")).alias("behind_ms"),
    )


def entries_per_minute(entries: DataFrame) -> DataFrame:
    """``source, minute, entries, errors, threads`` over entries with a readable time."""
    return (
        entries.where(F.col("ts").isNotNull())
        .groupBy("source", truncate_utc(F.col("ts"), MINUTE_MS).alias("minute"))
        .agg(
            F.count(F.lit(1)).alias("entries"),
            F.sum(_is(F.col("log_level") == ERROR)).alias("errors"),
            F.count_distinct("thread").alias("threads"),
        )
    )


def concurrent_threads(entries: DataFrame) -> DataFrame:
    """``source, minute, alive, writers``: threads alive and threads writing, per active minute.

    A thread is alive from the minute of its first to the minute of its last readable entry.
    Alive counts come from a sweep: +1 at each thread's first minute, -1 after its last,
    summed in minute order per file over the changing and active minutes only, so a thread
    alive for years costs two rows, not one per minute.
    """
    readable = entries.where(F.col("ts").isNotNull()).withColumn("minute", truncate_utc(F.col("ts"), MINUTE_MS))
    spans = readable.groupBy("source", "thread").agg(F.min("minute").alias("m1"), F.max("minute").alias("m2"))
    starts = spans.select("source", F.col("m1").alias("minute"), F.lit(1).cast("bigint").alias("delta"))
    ends = spans.select(
        "source",
        F.timestamp_millis(F.unix_millis("m2") + F.lit(MINUTE_MS)).alias("minute"),
        F.lit(-1).cast("bigint").alias("delta"),
    )
    writers = readable.groupBy("source", "minute").agg(F.count_distinct("thread").alias("writers"))
    events = (
        starts.unionByName(ends)
        .groupBy("source", "minute")
        .agg(F.sum("delta").alias("delta"))
        .join(writers, ["source", "minute"], "full")
    )
    running = Window.partitionBy("source").orderBy("minute").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    swept = events.withColumn("alive", F.sum(F.coalesce(F.col("delta"), F.lit(0))).over(running))
    return swept.where(F.col("writers").isNotNull()).select("source", "minute", "alive", "writers")


def idle_intervals(timed: DataFrame, threshold_ms: int = 60_000) -> DataFrame:
    """Gaps of at least ``threshold_ms``: where a thread sat idle and for how long."""
    return timed.where(F.col("time_diff_ms") >= threshold_ms).select(
        "source", "thread", "line_number", "class_name", "class_line", "ts", "next_ts", "time_diff_ms"
    )


def thread_sessions(timed: DataFrame, gap_ms: int = 1_800_000) -> DataFrame:
    """``source, thread, session, start_ts, end_ts, entries, first_line``: activity split at long silences.

    An entry starts a new session when the thread's previous entry is more than ``gap_ms``
    earlier, so an entry's session is one plus the number of earlier entries followed by such
    a gap.  That count runs per time bucket with a carry from earlier buckets.
    """
    readable = timed.where(F.col("ts").isNotNull()).select(
        "source", "thread", "tb", "ts", "line_number", "time_diff_ms"
    )
    counted = count_before(
        readable, ["source", "thread"], "tb", ["ts", "line_number"], F.col("time_diff_ms") > gap_ms
    )
    first = F.min(F.struct("ts", "line_number"))
    return (
        counted.groupBy("source", "thread", (F.col("before") + 1).cast("int").alias("session"))
        .agg(
            F.min("ts").alias("start_ts"),
            F.max("ts").alias("end_ts"),
            F.count(F.lit(1)).alias("entries"),
            first["line_number"].alias("first_line"),
        )
    )


def error_bursts(entries: DataFrame, min_errors: int = 5) -> DataFrame:
    """``source, minute, errors, threads, first_line`` for minutes with at least ``min_errors`` errors."""
    return (
        entries.where(F.col("ts").isNotNull() & (F.col("log_level") == ERROR))
        .groupBy("source", truncate_utc(F.col("ts"), MINUTE_MS).alias("minute"))
        .agg(
            F.count(F.lit(1)).alias("errors"),
            F.count_distinct("thread").alias("threads"),
            F.min("line_number").alias("first_line"),
        )
        .where(F.col("errors") >= min_errors)
    )


def duplicate_entries(entries: DataFrame) -> DataFrame:
    """Entries a file repeats: same thread, timestamp text and message, two or more times."""
    return (
        entries.groupBy("source", "thread", "ts_text", "message")
        .agg(
            F.count(F.lit(1)).alias("copies"),
            F.min("line_number").alias("first_line"),
            F.max("line_number").alias("last_line"),
        )
        .where(F.col("copies") >= 2)
    )


def message_first_last_seen(entries: DataFrame) -> DataFrame:
    """``message, entries, sources, first_ts, last_ts`` over all files."""
    return entries.groupBy("message").agg(
        F.count(F.lit(1)).alias("entries"),
        F.count_distinct("source").alias("sources"),
        F.min("ts").alias("first_ts"),
        F.max("ts").alias("last_ts"),
    )


def first_error_per_thread(entries: DataFrame) -> DataFrame:
    """``source, thread, line_number, ts, message, errors``: each thread's first ERROR entry.

    First means earliest readable time (unreadable times last), then smallest line number.
    """
    first = F.min(
        F.struct(
            F.col("ts").isNull().alias("no_ts"),
            F.col("ts").alias("ts"),
            F.col("line_number").alias("line_number"),
            F.col("message").alias("message"),
        )
    )
    best = (
        entries.where(F.col("log_level") == ERROR)
        .groupBy("source", "thread")
        .agg(first.alias("f"), F.count(F.lit(1)).alias("errors"))
    )
    return best.select(
        "source", "thread", F.col("f.line_number").alias("line_number"), F.col("f.ts").alias("ts"),
        F.col("f.message").alias("message"), "errors",
    )


def _nearest_rank(n: Column, percent: int) -> Column:
    """ceil(percent / 100 * n) in exact integer arithmetic."""
    return ((n * percent + 99) / 100).cast("bigint")


def gap_percentiles(timed: DataFrame) -> DataFrame:
    """``source, gaps, p50, p90, p99, max_gap``: exact nearest-rank percentiles of each file's gaps.

    Gaps are counted per distinct value, and only the ranges of values that hold a wanted rank
    are sorted.
    """
    values = (
        timed.where(F.col("time_diff_ms").isNotNull())
        .groupBy("source", F.col("time_diff_ms").alias("v"))
        .agg(F.count(F.lit(1)).alias("c"))
    )
    ranks = {f"p{percent}": partial(_nearest_rank, percent=percent) for percent in (50, 90, 99)}
    found = order_statistics(values, ["source"], "v", ranks | {"max_gap": lambda n: n})
    return found.withColumnRenamed("n", "gaps")


def late_shipped_entries(entries: DataFrame, lag_ms: int = 3_600_000) -> DataFrame:
    """Entries whose header line reached the shipper more than ``lag_ms`` after the entry's time."""
    lag = floor_millis_between(F.col("read_at"), F.col("ts"))
    return (
        entries.where(longer_than(F.col("read_at"), F.col("ts"), lag_ms))
        .select("source", "line_number", "thread", "ts", "read_at", lag.alias("lag_ms"))
    )


def zone_mix(entries: DataFrame) -> DataFrame:
    """``source, zone, entries, first_line``: the zone labels a file's entries carry."""
    return entries.groupBy("source", "zone").agg(
        F.count(F.lit(1)).alias("entries"), F.min("line_number").alias("first_line")
    )


def _named_account(col: Column) -> Column:
    return ~col.isin("", "-")


def account_activity(entries: DataFrame) -> DataFrame:
    """``account_id, entries, sources, threads, errors, first_ts, last_ts`` over named accounts."""
    return (
        entries.where(_named_account(F.col("account_id")))
        .groupBy("account_id")
        .agg(
            F.count(F.lit(1)).alias("entries"),
            F.count_distinct("source").alias("sources"),
            F.count_distinct("source", "thread").alias("threads"),
            F.sum(_is(F.col("log_level") == ERROR)).alias("errors"),
            F.min("ts").alias("first_ts"),
            F.max("ts").alias("last_ts"),
        )
    )


def exception_counts(entries: DataFrame) -> DataFrame:
    """``exception, entries, sources, errors``: stack traces by the exception on their first line."""
    first_continuation = F.get(F.split(F.col("message"), "\n", 3), 1)
    exception = trim_control(F.substring_index(first_continuation, ": ", 1))
    return (
        entries.where(_has_trace(F.col("message")))
        .select("source", "log_level", exception.alias("exception"))
        .where(F.col("exception") != "")
        .groupBy("exception")
        .agg(
            F.count(F.lit(1)).alias("entries"),
            F.count_distinct("source").alias("sources"),
            F.sum(_is(F.col("log_level") == ERROR)).alias("errors"),
        )
    )


def stack_trace_depths(entries: DataFrame) -> DataFrame:
    """``source, with_trace, frames, max_frames, deepest_line``: stack frame counts per file.

    A frame is a joined continuation line that starts with a tab and ``at ``.
    """
    continuation_lines = F.slice(F.split(F.col("message"), "\n"), 2, 1 << 30)
    frames = F.size(F.filter(continuation_lines, lambda x: x.startswith("\tat ")))
    per_entry = entries.select("source", "line_number", frames.alias("frames"))
    deepest = F.min(F.struct((-F.col("frames")).alias("k"), F.col("line_number").alias("n")))
    agg = per_entry.groupBy("source").agg(
        F.sum(_is(F.col("frames") > 0)).alias("with_trace"),
        F.sum("frames").cast("bigint").alias("frames"),
        F.max("frames").cast("bigint").alias("max_frames"),
        deepest.alias("d"),
    )
    return agg.select(
        "source",
        "with_trace",
        "frames",
        "max_frames",
        F.when(F.col("max_frames") > 0, F.col("d.n")).alias("deepest_line"),
    )


def hourly_level_counts(entries: DataFrame) -> DataFrame:
    """``hour, log_level, entries, sources`` over entries with a readable time."""
    return (
        entries.where(F.col("ts").isNotNull())
        .groupBy(truncate_utc(F.col("ts"), HOUR_MS).alias("hour"), "log_level")
        .agg(F.count(F.lit(1)).alias("entries"), F.count_distinct("source").alias("sources"))
    )


def thread_gap_histogram(timed: DataFrame) -> DataFrame:
    """``source, bucket_ms, gaps, total_ms``: gaps by order of magnitude (0, 1, 10, 100, ...)."""
    gap = F.col("time_diff_ms")
    magnitude = F.when(gap == 0, F.lit(0)).otherwise(
        F.pow(F.lit(10), F.length(gap.cast("string")) - 1).cast("bigint")
    )
    return (
        timed.where(gap.isNotNull())
        .groupBy("source", magnitude.alias("bucket_ms"))
        .agg(F.count(F.lit(1)).alias("gaps"), F.sum(gap).alias("total_ms"))
    )


def per_file_activity(lines: DataFrame, timed: DataFrame) -> DataFrame:
    """``source, lines, entries, errors, total_gap_ms, max_gap_ms, worst`` per file with lines.

    ``worst`` is a struct ``(k, line_number)`` of the largest gap, ``k`` its negated size.
    """
    line_counts = lines.groupBy("source").agg(F.count_distinct("line_number").alias("lines"))
    gaps = timed.groupBy("source").agg(
        F.count(F.lit(1)).alias("entries"),
        F.sum(_is(F.col("log_level") == ERROR)).alias("errors"),
        F.sum("time_diff_ms").alias("total_gap_ms"),
        F.max("time_diff_ms").alias("max_gap_ms"),
        F.min(
            F.when(
                F.col("time_diff_ms").isNotNull(),
                F.struct((-F.col("time_diff_ms")).alias("k"), F.col("line_number").alias("line_number")),
            )
        ).alias("worst"),
    )
    return line_counts.join(gaps, "source", "full")
