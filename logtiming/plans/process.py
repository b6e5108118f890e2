"""The process job: parse uploaded logs, time their threads, write CSV reports and summaries.

:func:`process_files` is the library entry point; it works on any lines table and upload
manifest and writes under an output root the caller chooses.  The functions named after
jobs take ``(spark, tables_dir)`` and write into a fresh run folder.
"""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logtiming.operators import lines as line_ops
from logtiming.operators import summary as summary_ops
from logtiming.operators.entries import ParsedLogs
from logtiming.plans import logs
from logtiming.session import run_folder
from logtiming.sources import reports


def summary_of(parsed: ParsedLogs, files: DataFrame, compat: bool) -> tuple[DataFrame, DataFrame]:
    """The summary rows of ``files`` and the timed entries they were computed from.

    The timed entries are persisted once and every per-file metric reads them; line counts
    come from the parse's cached lines, so the text is scanned once.
    """
    timed = parsed.timed(persist=True)
    per_file = summary_ops.file_metrics(parsed.base, timed, timed, compat)
    return summary_ops.summarize_files(files, per_file, compat), timed


def summary_against(
    parsed: ParsedLogs, files: DataFrame, clash_files: DataFrame | None = None
) -> tuple[DataFrame, DataFrame]:
    """Summary rows of ``files``, with report names unique across ``clash_files`` (default ``files``)."""
    summary, timed = summary_of(parsed, files, compat=False)
    if clash_files is not None:
        names = summary_ops.report_names(clash_files.select("source", "file_name"))
        summary = (
            summary.drop("report")
            .join(names, "source", "left")
            .withColumn("report", F.when(F.col("status") != summary_ops.NO_ENTRIES, F.col("report")))
            .select(*summary_ops.SUMMARY_COLUMNS)
        )
    return summary, timed


def process_files(
    spark: SparkSession,
    lines: DataFrame,
    files: DataFrame,
    out_root: str,
    report_root: str | None = None,
    clash_files: DataFrame | None = None,
) -> DataFrame:
    """Process every file of ``files`` and return its summary table (read back from ``out_root``).

    ``lines`` may contain re-sent copies.  The summary and rejects tables are written under
    ``out_root``, which must be new for each run.  Reports go to ``report_root`` (default
    ``<out_root>/reports``), which runs may share: writing a report replaces only its
    folder, so a run stopped halfway and run again leaves each report once, whole.
    ``clash_files`` is the manifest against which report names must be unique (default:
    ``files``).
    """
    report_root = report_root or f"{out_root}/reports"
    files = files.select("source", "file_name")
    parsed = ParsedLogs(lines.join(files.select("source"), "source", "left_semi"))
    try:
        line_ops.malformed_lines(parsed.located).write.parquet(f"{out_root}/rejects")
        summary, timed = summary_against(parsed, files, clash_files)
        summary.write.parquet(f"{out_root}/summary")
        written = spark.read.parquet(f"{out_root}/summary")
        rows = reports.report_rows(timed, written.select("source", "report"))
        reports.write_reports(rows, report_root)
        return written
    finally:
        parsed.release()


def summarize(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One summary row per uploaded file with the three headline sentences."""
    lines = logs.raw_lines(spark, tables_dir)
    files = logs.log_files(spark, tables_dir)
    parsed = ParsedLogs(lines)
    summary, _ = summary_of(parsed, files, compat=False)
    return summary_ops.with_sentences(summary)


def summarize_compat(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The legacy summary: copied entries after malformed lines, one extra line, double-typed gaps."""
    lines = logs.raw_lines(spark, tables_dir)
    files = logs.log_files(spark, tables_dir)
    parsed = ParsedLogs(lines, compat=True)
    summary, _ = summary_of(parsed, files, compat=True)
    return summary_ops.with_sentences(summary)


def write_reports_to(spark: SparkSession, tables_dir: str, root: str) -> None:
    """Write the timing report of every log with a report name under ``root``."""
    lines = logs.raw_lines(spark, tables_dir)
    files = logs.log_files(spark, tables_dir)
    parsed = ParsedLogs(lines)
    try:
        summary, timed = summary_of(parsed, files, compat=False)
        reports.write_reports(reports.report_rows(timed, summary.select("source", "report")), root)
    finally:
        parsed.release()


def write_reports(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write every log's timing report into a fresh root and return the rows written.

    The rows are read back from the files; report text is never null, so an empty field
    (which CSV stores like a null) is restored as an empty string.
    """
    root = run_folder(spark, "reports")
    write_reports_to(spark, tables_dir, root)
    written = reports.read_report(spark, root)
    return written.select(
        "report",
        "lineNumber",
        "time_diff_ms",
        *[F.coalesce(F.col(c), F.lit("")).alias(c) for c in reports.REPORT_COLUMNS[2:]],
    )


def write_reports_compat(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write reports in the legacy format: copied entries, trimmed values, backslash escapes.

    Returns the rows as a CSV reader sees them (strings trimmed, empty strings null), with
    the ``copy`` index that the file itself does not carry.
    """
    lines = logs.text_lines(spark, tables_dir)
    files = logs.log_files(spark, tables_dir)
    parsed = ParsedLogs(lines, compat=True)
    summary, timed = summary_of(parsed, files, compat=True)
    rows = reports.report_rows(timed, summary.select("source", "report"), extra=["copy"])
    reports.write_reports_single_file(rows, run_folder(spark, "reports-compat"))
    return reports.as_compat_reader_sees(rows)


def _remove_report_folders(spark: SparkSession, report_root: str, names: list[str]) -> None:
    """Delete the folders of the named reports under ``report_root``."""
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    escape = jvm.org.apache.spark.sql.catalyst.catalog.ExternalCatalogUtils.escapePathName
    for name in names:
        path = jvm.org.apache.hadoop.fs.Path(f"{report_root}/report={escape(name)}")
        path.getFileSystem(conf).delete(path, True)


def merge_new_files(
    spark: SparkSession,
    table: DataFrame,
    lines: DataFrame,
    new_files: DataFrame,
    all_files: DataFrame,
    out_root: str,
    report_root: str,
    removable_reports: set[str],
) -> DataFrame:
    """Merge the summaries of ``new_files`` into ``table`` by source and return the merged table.

    New sources are inserted and existing ones replaced; only the new files' reports are
    written.  A kept row whose report name now clashes with another file loses its report,
    and its report folder is removed when it is in ``removable_reports`` (reports written
    earlier in the same run).  Merging the same files again changes nothing.
    """
    fresh = process_files(spark, lines, new_files, f"{out_root}/new", report_root, clash_files=all_files)
    names = summary_ops.report_names(all_files.select("source", "file_name")).withColumnRenamed("report", "now")
    kept = (
        table.join(fresh.select("source"), "source", "left_anti")
        .join(names, "source", "left")
        .withColumn("lost", F.col("report").isNotNull() & F.col("now").isNull())
    )
    lost = [row["report"] for row in kept.where("lost").select("report").distinct().toLocalIterator()]
    _remove_report_folders(spark, report_root, [name for name in lost if name in removable_reports])
    merged = kept.withColumn("report", F.when(~F.col("lost"), F.col("report"))).select(
        *summary_ops.SUMMARY_COLUMNS
    ).unionByName(fresh)
    merged.write.parquet(f"{out_root}/merged")
    return spark.read.parquet(f"{out_root}/merged")


# Files uploaded at or after this instant are merged into the summary table incrementally.
UPSERT_CUTOFF = datetime(2025, 3, 12, tzinfo=timezone.utc)


def upsert_file_summaries(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Build the summary table from files uploaded before the cutoff, then merge in the later ones."""
    out = run_folder(spark, "upsert")
    report_root = f"{out}/reports"
    lines = logs.raw_lines(spark, tables_dir)
    files = logs.log_files(spark, tables_dir)
    cutoff = F.lit(UPSERT_CUTOFF).cast("timestamp")
    before = files.where(F.col("uploaded_at") < cutoff)
    initial = process_files(spark, lines, before, f"{out}/initial", report_root)
    written = {row["report"] for row in initial.where("report is not null").select("report").toLocalIterator()}
    later = files.where(F.col("uploaded_at") >= cutoff)
    return merge_new_files(spark, initial, lines, later, files, f"{out}/merge", report_root, written)


# DuckDB SQL restating the summary over the input tables (see logs.PARSED_LOGS_SQL).
SUMMARY_CTES_SQL = logs.PARSED_LOGS_SQL + r""",
line_counts AS (SELECT source, count(*) AS line_count FROM lines GROUP BY source),
totals AS (SELECT source, thread, sum(time_diff_ms)::BIGINT AS total FROM timed GROUP BY ALL),
thread_best AS (
  SELECT source, thread AS top_thread, total AS top_thread_ms FROM totals WHERE total IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY source ORDER BY total DESC, thread) = 1
),
message_best AS (
  SELECT source, message AS top_message, c AS top_message_count
  FROM (SELECT source, message, count(*) AS c FROM entries GROUP BY ALL)
  QUALIFY row_number() OVER (PARTITION BY source ORDER BY c DESC, message) = 1
),
stall_best AS (
  SELECT source, line_number AS stall_line, time_diff_ms AS stall_ms FROM timed WHERE time_diff_ms IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY source ORDER BY time_diff_ms DESC, line_number) = 1
),
file_entries AS (SELECT source, count(*) AS n_entries, count(time_diff_ms) AS n_gaps FROM timed GROUP BY source),
names AS (
  SELECT source, regexp_replace(file_name, '\.[^.]*$', '') AS name,
         count(*) OVER (PARTITION BY regexp_replace(file_name, '\.[^.]*$', '')) AS holders
  FROM log_files
),
summary AS (
  SELECT f.source, coalesce(lc.line_count, 0)::BIGINT AS line_count, top_thread, top_thread_ms,
         top_message, top_message_count, stall_line, stall_ms,
         CASE WHEN coalesce(n_entries, 0) = 0 THEN 'no_entries' WHEN n_gaps = 0 THEN 'no_gaps' ELSE 'ok' END
           AS status,
         CASE WHEN coalesce(n_entries, 0) > 0 AND holders = 1 THEN name END AS report
  FROM log_files f
  LEFT JOIN line_counts lc USING (source) LEFT JOIN thread_best USING (source)
  LEFT JOIN message_best USING (source) LEFT JOIN stall_best USING (source)
  LEFT JOIN file_entries USING (source) LEFT JOIN names USING (source)
)
"""

PROCESS_SUMMARY_SQL = "WITH " + SUMMARY_CTES_SQL + "SELECT * FROM summary"


def _java_double_sql(col: str) -> str:
    """SQL printing a whole number the way the JVM prints it as a double (4000.0, 1.0E7)."""
    text = f"{col}::VARCHAR"
    return (
        f"CASE WHEN {col} < 10000000 THEN {text} || '.0' ELSE substring({text}, 1, 1) || '.' || "
        f"coalesce(nullif(rtrim(substring({text}, 2), '0'), ''), '0') || 'E' || (length({text}) - 1)::VARCHAR END"
    )


SUMMARY_SENTENCES_SQL = "WITH " + SUMMARY_CTES_SQL + f"""
SELECT source, line_count, top_thread, top_thread_ms,
  'Thread with maximum total time difference: ' || top_thread || ' with total time taken: '
    || {_java_double_sql("top_thread_ms")} || ' ms' AS max_thread_execution,
  top_message, top_message_count,
  'Log message printed maximum times: ' || top_message || ' with count: ' || top_message_count::VARCHAR
    AS most_frequent_message,
  stall_line, stall_ms,
  'Maximum time a thread stopped at a line: ' || stall_line::VARCHAR || ' with time difference: '
    || {_java_double_sql("stall_ms")} || ' ms' AS max_thread_stop_time,
  status
FROM summary
"""

REPORT_ROWS_SQL = "WITH " + SUMMARY_CTES_SQL + """
SELECT s.report, t.line_number AS lineNumber, t.time_diff_ms, t.ts_text AS timestamp_initial, t.thread,
       t.account_id AS accountId, t.log_level AS logLevel, t.class_name AS className,
       t.class_line AS classLineNumber, t.message
FROM timed t JOIN summary s USING (source) WHERE s.report IS NOT NULL
"""

REPORT_ROWS_READ_BACK_SQL = "WITH " + SUMMARY_CTES_SQL + """
SELECT s.report, t.line_number AS lineNumber, t.time_diff_ms, nullif(t.ts_text, '') AS timestamp_initial,
       nullif(t.thread, '') AS thread, nullif(t.account_id, '') AS accountId, nullif(t.log_level, '') AS logLevel,
       nullif(t.class_name, '') AS className, nullif(t.class_line, '') AS classLineNumber,
       nullif(t.message, '') AS message
FROM timed t JOIN summary s USING (source) WHERE s.report IS NOT NULL
"""


# DuckDB SQL for the legacy form: each entry is repeated once more after every malformed
# line inside it; copy k holds the continuations seen before its (k+1)-th malformed line.
COMPAT_CTES_SQL = logs.PARSED_LOGS_SQL + r""",
seen AS (
  SELECT *, sum(CASE WHEN kind = 'malformed' THEN 1 ELSE 0 END)
              OVER (PARTITION BY source ORDER BY line_number ROWS UNBOUNDED PRECEDING) AS mal_seen
  FROM owned
),
owned_seen AS (
  SELECT s.*, h.mal_seen AS base_seen
  FROM seen s JOIN seen h ON h.source = s.source AND h.line_number = s.owner AND h.kind = 'header'
),
copy_counts AS (
  SELECT source, owner AS line_number, count(*) FILTER (WHERE kind = 'malformed') AS m
  FROM owned_seen GROUP BY source, owner
),
copies AS (
  SELECT h.*, unnest(range(0, c.m + 1))::INT AS copy
  FROM headers h JOIN copy_counts c USING (source, line_number)
),
copy_entries AS (
  SELECT c.source, c.line_number, c.copy, any_value(c.ts_text) AS ts_text, any_value(c.zone) AS zone,
         any_value(c.thread) AS thread, any_value(c.ip) AS ip, any_value(c.account_id) AS account_id,
         any_value(c.log_level) AS log_level, any_value(c.class_name) AS class_name,
         any_value(c.class_line) AS class_line,
         replace(any_value(c.raw_message), '"', '')
           || coalesce(string_agg(chr(10) || replace(o.line, '"', ''), '' ORDER BY o.line_number), '') AS message
  FROM copies c LEFT JOIN owned_seen o
    ON o.source = c.source AND o.owner = c.line_number AND o.kind = 'continuation'
   AND o.mal_seen - o.base_seen <= c.copy
  GROUP BY c.source, c.line_number, c.copy
),
copy_times AS (
  SELECT *, CASE WHEN regexp_matches(ts_text, '^\d{2}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}:\d{1,3}$')
         THEN try_cast('20' || substring(ts_text, 7, 2) || '-' || substring(ts_text, 1, 2) || '-'
                       || substring(ts_text, 4, 2) || ' ' || substring(ts_text, 10, 8) || '.'
                       || substring(ts_text, 19) AS TIMESTAMP) END AS ts
  FROM copy_entries
),
copy_timed AS (
  SELECT *, (epoch_ms(next_ts) - epoch_ms(ts))::DOUBLE AS time_diff_ms FROM (
    SELECT *, CASE WHEN ts IS NOT NULL THEN lead(ts) OVER (
      PARTITION BY source, thread, ts IS NULL ORDER BY ts, line_number, copy) END AS next_ts
    FROM copy_times)
),
c_line_counts AS (SELECT source, count(*) AS line_count FROM lines GROUP BY source),
c_totals AS (SELECT source, thread, sum(time_diff_ms) AS total FROM copy_timed GROUP BY ALL),
c_thread_best AS (
  SELECT source, thread AS top_thread, total AS top_thread_ms FROM c_totals WHERE total IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY source ORDER BY total DESC, thread) = 1
),
c_message_best AS (
  SELECT source, message AS top_message, c AS top_message_count
  FROM (SELECT source, message, count(*) AS c FROM copy_timed GROUP BY ALL)
  QUALIFY row_number() OVER (PARTITION BY source ORDER BY c DESC, message) = 1
),
c_stall_best AS (
  SELECT source, line_number AS stall_line, time_diff_ms AS stall_ms FROM copy_timed WHERE time_diff_ms IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY source ORDER BY time_diff_ms DESC, line_number, copy) = 1
),
c_file_entries AS (SELECT source, count(*) AS n_entries, count(time_diff_ms) AS n_gaps FROM copy_timed GROUP BY source),
c_names AS (
  SELECT source, regexp_replace(file_name, '\.[^.]*$', '') AS name,
         count(*) OVER (PARTITION BY regexp_replace(file_name, '\.[^.]*$', '')) AS holders
  FROM log_files
),
c_summary AS (
  SELECT f.source, (coalesce(lc.line_count, 0) + 1)::BIGINT AS line_count, top_thread, top_thread_ms,
         top_message, top_message_count, stall_line, stall_ms,
         CASE WHEN coalesce(n_entries, 0) = 0 THEN 'no_entries' WHEN n_gaps = 0 THEN 'no_gaps' ELSE 'ok' END
           AS status,
         CASE WHEN coalesce(n_entries, 0) > 0 AND holders = 1 THEN name END AS report
  FROM log_files f
  LEFT JOIN c_line_counts lc USING (source) LEFT JOIN c_thread_best USING (source)
  LEFT JOIN c_message_best USING (source) LEFT JOIN c_stall_best USING (source)
  LEFT JOIN c_file_entries USING (source) LEFT JOIN c_names USING (source)
)
"""

COMPAT_ENTRIES_SQL = "WITH " + COMPAT_CTES_SQL + """
SELECT source, line_number, ts_text, zone, thread, ip, account_id, log_level, class_name, class_line, message, copy
FROM copy_entries
"""

COMPAT_SUMMARY_SQL = "WITH " + COMPAT_CTES_SQL + f"""
SELECT source, line_count, top_thread, top_thread_ms,
  'Thread with maximum total time difference: ' || top_thread || ' with total time taken: '
    || {_java_double_sql("top_thread_ms::BIGINT")} || ' ms' AS max_thread_execution,
  top_message, top_message_count,
  'Log message printed maximum times: ' || top_message || ' with count: ' || top_message_count::VARCHAR
    AS most_frequent_message,
  stall_line, stall_ms,
  'Maximum time a thread stopped at a line: ' || stall_line::VARCHAR || ' with time difference: '
    || {_java_double_sql("stall_ms::BIGINT")} || ' ms' AS max_thread_stop_time,
  status
FROM c_summary
"""

COMPAT_REPORT_ROWS_SQL = "WITH " + COMPAT_CTES_SQL + r"""
SELECT s.report, t.line_number AS lineNumber, t.copy, t.time_diff_ms,
       nullif(regexp_replace(t.ts_text, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '') AS timestamp_initial,
       nullif(regexp_replace(t.thread, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '') AS thread,
       nullif(regexp_replace(t.account_id, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '') AS accountId,
       nullif(regexp_replace(t.log_level, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '') AS logLevel,
       nullif(regexp_replace(t.class_name, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '') AS className,
       nullif(regexp_replace(t.class_line, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '') AS classLineNumber,
       nullif(regexp_replace(t.message, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '') AS message
FROM copy_timed t JOIN c_summary s USING (source) WHERE s.report IS NOT NULL
"""
