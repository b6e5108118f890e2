"""One summary record per uploaded log file: line count, top thread, top message, longest stall.

The summary joins small per-file tables (one row per file) onto the upload manifest, so
files with no lines or no entries still get a row, with null metrics and a status that
says why.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from logtiming.functions.times import java_double_text
from logtiming.operators import metrics

SUMMARY_COLUMNS = [
    "source",
    "line_count",
    "top_thread",
    "top_thread_ms",
    "top_message",
    "top_message_count",
    "stall_line",
    "stall_ms",
    "status",
    "report",
]

SENTENCE_SUMMARY_COLUMNS = [
    "source",
    "line_count",
    "top_thread",
    "top_thread_ms",
    "max_thread_execution",
    "top_message",
    "top_message_count",
    "most_frequent_message",
    "stall_line",
    "stall_ms",
    "max_thread_stop_time",
    "status",
]

# Sentence templates of the summary, as (text before value 1, text between, text after).
THREAD_SENTENCE = ("Thread with maximum total time difference: ", " with total time taken: ", " ms")
MESSAGE_SENTENCE = ("Log message printed maximum times: ", " with count: ", "")
STALL_SENTENCE = ("Maximum time a thread stopped at a line: ", " with time difference: ", " ms")

OK, NO_ENTRIES, NO_GAPS = "ok", "no_entries", "no_gaps"


def report_name(file_name):
    """The report a file's timing is written under: its name without the last extension."""
    return F.regexp_replace(file_name, r"\.[^.]*$", "")


def report_names(files: DataFrame) -> DataFrame:
    """``source, report``: each file's report name, null where two or more files share it."""
    named = files.select("source", report_name(F.col("file_name")).alias("report"))
    holders = F.count(F.lit(1)).over(Window.partitionBy("report"))
    return named.select("source", F.when(holders == 1, F.col("report")).alias("report"))


def report_name_collisions(files: DataFrame) -> DataFrame:
    """``report, files, sources``: report names that two or more uploaded files share."""
    named = files.select("source", report_name(F.col("file_name")).alias("report"))
    return (
        named.groupBy("report")
        .agg(F.count(F.lit(1)).alias("files"), F.sort_array(F.collect_list("source")).alias("sources"))
        .where(F.col("files") >= 2)
    )


def file_metrics(lines: DataFrame, entries: DataFrame, timed: DataFrame, compat: bool = False) -> DataFrame:
    """Per-file metrics, one row per source with lines: counts, winners and status."""
    counts = metrics.line_count(lines)
    if compat:
        counts = counts.withColumn("line_count", F.col("line_count") + 1)
    threads = metrics.top_thread(metrics.thread_totals(entries))
    messages = metrics.top_message(metrics.message_counts(entries))
    stall = metrics.longest_stall(timed, compat).drop("stall_thread")
    joined = counts.join(messages, "source", "left").join(threads, "source", "left").join(stall, "source", "left")
    status = (
        F.when(F.col("top_message_count").isNull(), F.lit(NO_ENTRIES))
        .when(F.col("stall_ms").isNull(), F.lit(NO_GAPS))
        .otherwise(F.lit(OK))
    )
    if compat:
        joined = joined.withColumn("top_thread_ms", F.col("top_thread_ms").cast("double")).withColumn(
            "stall_ms", F.col("stall_ms").cast("double")
        )
    return joined.withColumn("status", status)


def summarize_files(files: DataFrame, per_file: DataFrame, compat: bool = False) -> DataFrame:
    """One row per uploaded file with its metrics and report name (see :data:`SUMMARY_COLUMNS`).

    Files with no lines count 0 lines (1 in ``compat``, which counts an extra end line) and
    have status ``no_entries``.  The report name is null for files without entries and for
    files whose report name another file shares.
    """
    names = report_names(files)
    empty_lines = F.lit(1 if compat else 0).cast("bigint")
    out = (
        files.select("source")
        .join(per_file, "source", "left")
        .join(names, "source", "left")
        .withColumn("line_count", F.coalesce(F.col("line_count"), empty_lines))
        .withColumn("status", F.coalesce(F.col("status"), F.lit(NO_ENTRIES)))
        .withColumn("report", F.when(F.col("status") != NO_ENTRIES, F.col("report")))
    )
    return out.select(*SUMMARY_COLUMNS)


def with_sentences(summary: DataFrame) -> DataFrame:
    """Add the three human-readable sentences; each is null when a value in it is null."""

    def sentence(template, first, second):
        return F.concat(F.lit(template[0]), first, F.lit(template[1]), second, F.lit(template[2]))

    return summary.select(
        "source",
        "line_count",
        "top_thread",
        "top_thread_ms",
        sentence(THREAD_SENTENCE, F.col("top_thread"), java_double_text(F.col("top_thread_ms"))).alias(
            "max_thread_execution"
        ),
        "top_message",
        "top_message_count",
        sentence(MESSAGE_SENTENCE, F.col("top_message"), F.col("top_message_count").cast("string")).alias(
            "most_frequent_message"
        ),
        "stall_line",
        "stall_ms",
        sentence(STALL_SENTENCE, F.col("stall_line").cast("string"), java_double_text(F.col("stall_ms"))).alias(
            "max_thread_stop_time"
        ),
        "status",
    )
