"""Jobs from shipped lines to timed entries.  Each takes ``(spark, tables_dir)``.

Jobs whose purpose includes keeping a table (deduplicated lines, entries, rejects) write it
as Parquet into a fresh run folder under the shared checkpoint root and return it read back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logtiming.operators import lines as line_ops
from logtiming.operators import timing
from logtiming.operators.entries import ENTRY_COLUMNS
from logtiming.plans import logs
from logtiming.session import run_folder
from logtiming.sources import shipped


def _written(df: DataFrame, spark: SparkSession, name: str) -> DataFrame:
    path = run_folder(spark, name)
    df.write.parquet(path)
    return spark.read.parquet(path)


def dedupe_shipped_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Deduplicated lines table: one row per ``(source, line_number)`` with line, host and read_at."""
    deduped = shipped.dedupe_shipped_lines(shipped.shipped_lines(spark, tables_dir))
    return _written(deduped, spark, "lines")


def classify_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every physical line labelled ``header``, ``malformed`` or ``continuation``."""
    return line_ops.classify_lines(logs.raw_lines(spark, tables_dir))


def extract_fields(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The nine positional fields of every header line."""
    return line_ops.extract_fields(logs.raw_lines(spark, tables_dir))


def assemble_entries(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Multi-line entries: each header with its continuation lines joined to the message."""
    return logs.entries(spark, tables_dir).select(*ENTRY_COLUMNS)


def assemble_entries_compat(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Entries in the legacy form, with an extra copy after each malformed line."""
    return logs.entries(spark, tables_dir, compat=True).select(*ENTRY_COLUMNS, "copy")


def clean_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each entry's message without double quotes, and how many quotes were removed."""
    return logs.entries(spark, tables_dir).select("source", "line_number", "message", "quotes_removed")


def malformed_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rejected ``[`` lines with the entry they interrupt, kept as a rejects table."""
    return _written(line_ops.malformed_lines(logs.located(spark, tables_dir)), spark, "rejects")


def parse_entries(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The whole text-to-entries job: writes the entries table and the rejects table."""
    parsed = logs.parsed(spark, tables_dir)
    try:
        _written(line_ops.malformed_lines(parsed.located), spark, "rejects")
        return _written(parsed.entries.select(*ENTRY_COLUMNS), spark, "entries")
    finally:
        parsed.release()


def preamble_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lines before each file's first header."""
    return line_ops.preamble_lines(logs.located(spark, tables_dir))


def parse_timestamps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each entry's timestamp text and its UTC instant."""
    return timing.parse_timestamps(logs.headers(spark, tables_dir))


def next_timestamp(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each entry with the time of its thread's next entry."""
    return logs.timed_headers(spark, tables_dir).select("source", "line_number", "thread", "ts", "next_ts")


def thread_gaps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The timed entries table."""
    return timing.thread_gaps(logs.parsed(spark, tables_dir))


def bad_timestamp_entries(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Entries whose timestamp text is not a real date and time, kept as a quarantine table."""
    bad = logs.headers(spark, tables_dir).where(F.col("ts").isNull())
    return _written(bad.select("source", "line_number", "thread", "ts_text"), spark, "bad_timestamps")


# DuckDB SQL restating each job's result over the input tables (see logs.PARSED_LOGS_SQL).
_WITH = "WITH " + logs.PARSED_LOGS_SQL

DEDUPED_LINES_SQL = """
SELECT source, line_number, any_value(line) AS line, any_value(host) AS host, any_value(read_at) AS read_at
FROM log_lines GROUP BY source, line_number
"""

LINE_KINDS_SQL = _WITH + "SELECT source, line_number, kind FROM kinds"

HEADER_FIELDS_SQL = _WITH + """
SELECT source, line_number, ts_text, zone, thread, ip, account_id, log_level, class_name, class_line,
       replace(raw_message, '"', '') AS message
FROM headers
"""

ENTRIES_SQL = _WITH + """
SELECT source, line_number, ts_text, zone, thread, ip, account_id, log_level, class_name, class_line, message
FROM entries
"""

CLEAN_MESSAGES_SQL = _WITH + "SELECT source, line_number, message, quotes_removed FROM entries"

MALFORMED_LINES_SQL = _WITH + "SELECT source, line_number, line, owner AS entry_line FROM owned WHERE kind = 'malformed'"

PREAMBLE_LINES_SQL = _WITH + "SELECT source, line_number, line, kind FROM owned WHERE owner IS NULL"

ENTRY_TIMES_SQL = _WITH + "SELECT source, line_number, ts_text, ts FROM entries"

NEXT_TIMESTAMPS_SQL = _WITH + "SELECT source, line_number, thread, ts, next_ts FROM timed"

TIMED_ENTRIES_SQL = _WITH + """
SELECT source, line_number, ts_text, zone, thread, ip, account_id, log_level, class_name, class_line, message,
       ts, next_ts, time_diff_ms
FROM timed
"""

BAD_TIMESTAMPS_SQL = _WITH + "SELECT source, line_number, thread, ts_text FROM entries WHERE ts IS NULL"
