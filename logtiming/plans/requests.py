"""Request jobs: answer process and download calls and count their outcomes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from logtiming.operators import requests as request_ops
from logtiming.operators.entries import ParsedLogs
from logtiming.plans import logs
from logtiming.plans.process import SUMMARY_CTES_SQL, process_files, summary_of
from logtiming.session import run_folder
from logtiming.sources import reports


def _summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    lines = logs.raw_lines(spark, tables_dir)
    summary, _ = summary_of(ParsedLogs(lines), logs.log_files(spark, tables_dir), compat=False)
    return summary


def process_requests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each process request with the summary of the file it names, or an error status."""
    return request_ops.process_answers(
        logs.api_requests(spark, tables_dir), logs.log_files(spark, tables_dir), _summary(spark, tables_dir)
    )


def download_requests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each download request: ready with its report, or not found.

    Runs the process job first (summary and reports), then reads the rows of every
    downloaded report.  The downloads folder keeps each report once, and which requests it answers.
    """
    out = run_folder(spark, "download")
    summary = process_files(spark, logs.raw_lines(spark, tables_dir), logs.log_files(spark, tables_dir), out)
    requests = logs.api_requests(spark, tables_dir)
    processes = request_ops.process_answers(requests, logs.log_files(spark, tables_dir), summary)
    answers = request_ops.download_answers(requests, processes)
    ready = answers.where(answers["status"] == request_ops.READY)
    reports.read_reports_named(spark, f"{out}/reports", ready).write.parquet(f"{out}/downloads/reports")
    ready.select("request_id", "report").write.parquet(f"{out}/downloads/requests")
    return answers


def request_outcomes_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Request outcomes per day and action."""
    requests = logs.api_requests(spark, tables_dir)
    processes = request_ops.process_answers(requests, logs.log_files(spark, tables_dir), _summary(spark, tables_dir))
    downloads = request_ops.download_answers(requests, processes)
    return request_ops.request_outcomes_daily(requests, processes, downloads)


def duplicate_submissions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Process requests repeating one for the same file within ten seconds."""
    return request_ops.duplicate_submissions(logs.api_requests(spark, tables_dir), 10_000)


# DuckDB SQL restating the request answers over the input tables (see process.SUMMARY_CTES_SQL).
_ANSWER_CTES_SQL = SUMMARY_CTES_SQL + """,
proc AS (SELECT * FROM api_requests WHERE action = 'process'),
matches AS (
  SELECT p.request_id, count(f.source) AS n, min(f.source) AS only_source
  FROM proc p LEFT JOIN log_files f ON f.file_name = p.file_name AND f.uploaded_at <= p.requested_at
  GROUP BY p.request_id
),
answers AS (
  SELECT p.request_id, CASE WHEN m.n = 1 THEN m.only_source END AS source,
         CASE WHEN p.file_name IS NULL THEN 'missing_name' WHEN m.n = 0 THEN 'not_found'
              WHEN m.n > 1 THEN 'ambiguous' ELSE s.status END AS status,
         s.line_count, s.top_thread, s.top_thread_ms, s.top_message, s.top_message_count, s.stall_line,
         s.stall_ms, s.report
  FROM proc p JOIN matches m USING (request_id)
  LEFT JOIN summary s ON s.source = CASE WHEN m.n = 1 THEN m.only_source END
),
producers AS (
  SELECT a.request_id, a.report, a.source, r.requested_at
  FROM answers a JOIN api_requests r USING (request_id) WHERE a.report IS NOT NULL
),
dl AS (SELECT * FROM api_requests WHERE action = 'download'),
best AS (
  SELECT d.request_id, p.source
  FROM dl d JOIN producers p ON p.report = d.file_name AND p.requested_at <= d.requested_at
  QUALIFY row_number() OVER (PARTITION BY d.request_id ORDER BY p.requested_at DESC, p.request_id DESC) = 1
),
downloads AS (
  SELECT d.request_id,
         CASE WHEN d.file_name IS NULL THEN 'missing_name' WHEN b.source IS NOT NULL THEN 'ready'
              ELSE 'not_found' END AS status,
         b.source, CASE WHEN b.source IS NOT NULL THEN d.file_name END AS report
  FROM dl d LEFT JOIN best b USING (request_id)
)
"""

PROCESS_ANSWERS_SQL = "WITH " + _ANSWER_CTES_SQL + "SELECT * FROM answers"

DOWNLOAD_ANSWERS_SQL = "WITH " + _ANSWER_CTES_SQL + "SELECT * FROM downloads"

DAILY_OUTCOMES_SQL = "WITH " + _ANSWER_CTES_SQL + """,
outcomes AS (
  SELECT request_id, status FROM answers UNION ALL SELECT request_id, status FROM downloads
)
SELECT CAST(r.requested_at AS DATE) AS day, r.action, o.status, count(*) AS requests,
       count(DISTINCT r.client_ip) AS clients
FROM api_requests r JOIN outcomes o USING (request_id) GROUP BY ALL
"""

REPEATED_SUBMISSIONS_SQL = """
SELECT request_id, file_name, previous_id, delay_us // 1000 AS delay_ms FROM (
  SELECT request_id, file_name, lag(request_id) OVER w AS previous_id,
         epoch_us(requested_at) - epoch_us(lag(requested_at) OVER w) AS delay_us
  FROM api_requests WHERE action = 'process' AND file_name IS NOT NULL
  WINDOW w AS (PARTITION BY file_name ORDER BY requested_at, request_id)
) WHERE previous_id IS NOT NULL AND delay_us <= 10000000
"""
