"""Answering the service's process and download requests from the upload manifest and summaries.

A process request names a file; it resolves against the uploads that existed at request
time.  A download names a report; it is ready once an earlier process request produced
that report.  The download lookup is an as-of join bucketed by time, so a report that is
downloaded very often still spreads over many tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from logtiming.functions.times import floor_millis_between, longer_than, utc_date
from logtiming.operators.ordered import latest_at_or_before, previous_in_order

PROCESS, DOWNLOAD = "process", "download"
MISSING_NAME, NOT_FOUND, AMBIGUOUS, READY = "missing_name", "not_found", "ambiguous", "ready"

ANSWER_COLUMNS = [
    "request_id",
    "source",
    "status",
    "line_count",
    "top_thread",
    "top_thread_ms",
    "top_message",
    "top_message_count",
    "stall_line",
    "stall_ms",
    "report",
]


def process_answers(requests: DataFrame, files: DataFrame, summary: DataFrame) -> DataFrame:
    """One row per process request: the matched file's summary, or why there is none.

    A file matches when its name equals the requested name exactly and it was uploaded at
    or before the request.  Only a name's two earliest uploads are looked at: they tell none, one
    and several apart, so a common name does not multiply its requests by its uploads.
    """
    asked = requests.where(F.col("action") == PROCESS).select("request_id", "file_name", "requested_at")
    place = F.row_number().over(Window.partitionBy("file_name").orderBy("uploaded_at", "source"))
    uploads = (
        files.where(F.col("uploaded_at").isNotNull() & F.col("source").isNotNull())
        .withColumn("place", place)
        .where("place <= 2")
        .select(F.col("file_name").alias("f_name"), "source", "uploaded_at")
    )
    matched = asked.join(
        uploads,
        (F.col("file_name") == F.col("f_name")) & (F.col("uploaded_at") <= F.col("requested_at")),
        "left",
    )
    resolved = matched.groupBy("request_id", "file_name").agg(
        F.count("source").alias("matches"), F.min("source").alias("only")
    )
    status = (
        F.when(F.col("file_name").isNull(), F.lit(MISSING_NAME))
        .when(F.col("matches") == 0, F.lit(NOT_FOUND))
        .when(F.col("matches") > 1, F.lit(AMBIGUOUS))
    )
    picked = resolved.select(
        "request_id", F.when(F.col("matches") == 1, F.col("only")).alias("source"), status.alias("failure")
    )
    return (
        picked.join(summary, "source", "left")
        .withColumn("status", F.coalesce(F.col("failure"), F.col("status")))
        .select(*ANSWER_COLUMNS)
    )


def report_producers(requests: DataFrame, answers: DataFrame) -> DataFrame:
    """``request_id, report, source, requested_at`` of the process requests that produced a report."""
    return (
        answers.where(F.col("report").isNotNull())
        .select("request_id", "report", "source")
        .join(requests.select("request_id", "requested_at"), "request_id")
    )


def answer_downloads(downloads: DataFrame, producers: DataFrame) -> DataFrame:
    """``request_id, status, source, report`` for download requests against known producers.

    ``downloads`` has ``request_id, file_name, requested_at``.  A download is ``ready`` when a
    producer of the named report came at or before it, and takes the latest such producer
    (ties: the larger request id).
    """
    named = downloads.select("request_id", F.col("file_name").alias("report"), "requested_at")
    found = latest_at_or_before(
        producers,
        named.where(F.col("report").isNotNull()),
        key="report",
        time="requested_at",
        probe_id="request_id",
        tie="request_id",
        payload=F.col("source"),
    )
    joined = named.join(found, "request_id", "left")
    ready = F.col("match").isNotNull()
    status = (
        F.when(F.col("report").isNull(), F.lit(MISSING_NAME))
        .when(ready, F.lit(READY))
        .otherwise(F.lit(NOT_FOUND))
    )
    return joined.select(
        "request_id",
        status.alias("status"),
        F.when(ready, F.col("match")).alias("source"),
        F.when(ready, F.col("report")).alias("report"),
    )


def download_answers(requests: DataFrame, answers: DataFrame) -> DataFrame:
    """``request_id, status, source, report`` for every download request.

    ``answers`` are the process answers with their ``report``; a download is ``ready`` when a
    process request for that report came at or before it.
    """
    downloads = requests.where(F.col("action") == DOWNLOAD)
    return answer_downloads(downloads, report_producers(requests, answers))


def request_outcomes_daily(requests: DataFrame, processes: DataFrame, downloads: DataFrame) -> DataFrame:
    """``day, action, status, requests, clients`` per UTC day."""
    outcomes = processes.select("request_id", "status").unionByName(downloads.select("request_id", "status"))
    return (
        requests.where(F.col("action").isin(PROCESS, DOWNLOAD))
        .join(outcomes, "request_id")
        .groupBy(utc_date(F.col("requested_at")).alias("day"), "action", "status")
        .agg(F.count(F.lit(1)).alias("requests"), F.count_distinct("client_ip").alias("clients"))
    )


def duplicate_submissions(requests: DataFrame, within_ms: int = 10_000, bucket_ms: int = 3_600_000) -> DataFrame:
    """Process requests that repeat the previous one for the same file name within ``within_ms``.

    Requests of a name are ordered by time, then id; the previous request comes from a window
    per name and hour with a carry from earlier hours.
    """
    named = requests.where((F.col("action") == PROCESS) & F.col("file_name").isNotNull()).select(
        "request_id",
        "file_name",
        "requested_at",
        F.floor(F.unix_millis("requested_at") / F.lit(bucket_ms)).cast("bigint").alias("hb"),
    )
    payload = F.struct(F.col("request_id").alias("request_id"), F.col("requested_at").alias("requested_at"))
    linked = previous_in_order(named, ["file_name"], "hb", ["requested_at", "request_id"], payload)
    delay = floor_millis_between(F.col("requested_at"), F.col("prev.requested_at"))
    return (
        linked.where(~longer_than(F.col("requested_at"), F.col("prev.requested_at"), within_ms))
        .select("request_id", "file_name", F.col("prev.request_id").alias("previous_id"), delay.alias("delay_ms"))
    )
