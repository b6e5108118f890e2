"""Entries without their messages, for everything that an entry's header alone decides.

Threads, times, levels, accounts and code locations stand in the header line.  Jobs on these drop all
continuation lines where the text is read and cut headers there, so only the fields that a job
uses are shuffled or kept, never a line's text.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.storagelevel import StorageLevel

from logtiming.functions.fields import ENTRY_FIELDS, header_fields, is_header_line, pieces
from logtiming.functions.times import parse_log_ts
from logtiming.operators.entries import DEFAULT_BUCKET_LINES, DEFAULT_TIME_BUCKET_MS
from logtiming.operators.timing import successor, with_thread_gaps

#: Header fields that a timed table can carry besides its thread and times.
OTHER_FIELDS = [name for name in ENTRY_FIELDS if name not in ("thread", "message")]


def header_rows(lines: DataFrame) -> DataFrame:
    """``source, line_number, read_at``, the fields and ``ts`` of every header line, copies included."""
    cut = lines.where(is_header_line(F.col("line"))).withColumn("_p", pieces(F.col("line")))
    fields = header_fields(p=F.col("_p"))
    return (
        cut.select("source", "line_number", "read_at", *[fields[name].alias(name) for name in ENTRY_FIELDS if name != "message"])
        .withColumn("ts", parse_log_ts(F.col("ts_text")))
    )


def with_time_bucket(headers: DataFrame) -> DataFrame:
    """Add ``tb``, the time bucket an entry falls in; those without a readable time are dealt by line number."""
    slot = F.floor(F.unix_millis("ts") / F.lit(DEFAULT_TIME_BUCKET_MS)).cast("bigint")
    unreadable = F.lit(-1) - F.floor(F.col("line_number") / F.lit(DEFAULT_BUCKET_LINES)).cast("bigint")
    return headers.withColumn("tb", F.when(F.col("ts").isNotNull(), slot).otherwise(unreadable))


def first_of_bucket(headers: DataFrame) -> DataFrame:
    """``source, thread, tb, first``: the earliest readable entry of each time bucket."""
    first = F.min(successor(headers)).alias("first")
    return headers.where(F.col("ts").isNotNull()).groupBy("source", "thread", "tb").agg(first)


def entry_headers(lines: DataFrame, persist: bool = False) -> DataFrame:
    """One row per entry, without its message; ``persist`` it for jobs that read it more than once."""
    headers = header_rows(lines).dropDuplicates(["source", "line_number"])
    return headers.persist(StorageLevel.MEMORY_AND_DISK) if persist else headers


def timed_headers(lines: DataFrame, persist: bool = False, fields: Sequence[str] = OTHER_FIELDS) -> DataFrame:
    """Entries without their messages, with ``next``, ``next_ts`` and ``time_diff_ms``.

    The headers are stored by thread and time bucket, as the steps after it need them.  Name the
    ``fields`` that a job uses: stored rows hold no others.
    """
    kept = header_rows(lines).select("source", "line_number", "read_at", "thread", "ts", *fields)
    headers = with_time_bucket(kept.dropDuplicates(["source", "line_number"])).repartition("source", "thread", "tb")
    headers = headers.persist(StorageLevel.MEMORY_AND_DISK)
    timed = with_thread_gaps(headers, first_of_bucket(headers))
    return timed.persist(StorageLevel.MEMORY_AND_DISK) if persist else timed
