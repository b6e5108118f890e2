"""Per-thread timing: parsed timestamps, the next entry of the same thread, and the gap to it.

A thread is a ``(source, thread)`` pair.  Its entries with a readable timestamp are
ordered by ``(ts, line_number)`` (plus ``copy`` for legacy duplicated entries);
each entry's gap is the time until the next one, charged to the earlier entry.

Hot threads
-----------
Partitioning a window by thread alone would sort a thread that writes a third of all
rows on one task.  The entries arrive partitioned by ``(source, thread, tb)`` where ``tb``
is a short time bucket, so the window runs per bucket.  Only the last entry of each bucket
lacks its successor; a small table with the first timestamp of every non-empty bucket
supplies it (the next bucket's first entry is the successor, since buckets follow time).
That table is split by hours in turn, so a thread that writes every second has no long sort.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from logtiming.functions.times import millis_between
from logtiming.operators.entries import ENTRY_COLUMNS, ParsedLogs
from logtiming.operators.ordered import from_neighbour

TIMED_COLUMNS = [*ENTRY_COLUMNS, "ts", "next_ts", "time_diff_ms"]


def successor(entries: DataFrame) -> Column:
    """What an entry's predecessor keeps of it: its time, line number and, where ``entries`` has it, code location."""
    return F.struct("ts", "line_number", *[name for name in ("class_name", "class_line") if name in entries.columns])


def with_next_timestamp(entries: DataFrame, firsts: DataFrame, compat: bool = False) -> DataFrame:
    """Add ``next_ts``: the timestamp of the same thread's next entry in time order.

    ``entries`` must carry the internal ``tb`` and ``ts`` columns of
    :class:`logtiming.operators.entries.ParsedLogs`, and ``firsts`` is its table of each time
    bucket's earliest entry.  Entries with a null ``ts`` get a null ``next_ts`` and are
    skipped by the others.  ``next`` holds what :func:`successor` keeps of the next entry.
    """
    order = ["ts", "line_number", "copy"] if compat else ["ts", "line_number"]
    in_bucket = Window.partitionBy("source", "thread", "tb").orderBy(*order)
    stepped = entries.withColumn("next_here", F.lead(successor(entries)).over(in_bucket))

    following = from_neighbour(firsts, ["source", "thread"], "tb", "first", F.lead, "next_bucket")
    return (
        stepped.join(following, ["source", "thread", "tb"], "left")
        .withColumn(
            "next",
            F.when(F.col("ts").isNotNull(), F.coalesce(F.col("next_here"), F.col("next_bucket"))),
        )
        .withColumn("next_ts", F.col("next.ts"))
        .drop("next_here", "next_bucket")
    )


def with_thread_gaps(entries: DataFrame, firsts: DataFrame, compat: bool = False) -> DataFrame:
    """Add ``next_ts`` and ``time_diff_ms``, the whole milliseconds until the thread's next entry."""
    timed = with_next_timestamp(entries, firsts, compat)
    gap = millis_between(F.col("next_ts"), F.col("ts"))
    if compat:
        gap = gap.cast("double")
    return timed.withColumn("time_diff_ms", gap)


def parse_timestamps(entries: DataFrame) -> DataFrame:
    """``source, line_number, ts_text, ts``: each entry's timestamp as a UTC instant.

    The text ``MM-dd-yy HH:mm:ss:F`` (1 to 3 fraction digits, a decimal fraction of a
    second) is read as UTC wall-clock time; the zone label is never applied.  Text that is
    not a real date and time gives a null ``ts`` rather than an error.
    """
    return entries.select("source", "line_number", "ts_text", "ts")


def thread_gaps(parsed: ParsedLogs) -> DataFrame:
    """The timed entries table: every entry column plus ``ts``, ``next_ts`` and ``time_diff_ms``."""
    return timed_entries(parsed).select(*TIMED_COLUMNS)


def timed_entries(parsed: ParsedLogs) -> DataFrame:
    """Entries of a parse with ``next_ts`` and ``time_diff_ms`` (and the internal columns)."""
    return parsed.timed()
