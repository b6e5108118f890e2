"""Shared building blocks of the jobs: the input tables and the parsed views every job starts from.

Every job reads ``log_lines`` as shipped (re-sent copies included) and lets the entry
pipeline drop the copies inside its first shuffle, so no job pays for a separate
deduplication pass.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from logtiming.functions.times import utc_instant
from logtiming.operators import entries as entry_ops
from logtiming.operators import headers as header_ops
from logtiming.operators import timing
from logtiming.session import read_instants, read_table


def raw_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``source, line_number, line, read_at`` of ``log_lines``, re-sent copies included."""
    df = read_instants(spark, tables_dir, "log_lines")
    read_at = utc_instant(df["read_at"], df.schema["read_at"].dataType)
    return df.select("source", "line_number", "line", read_at.alias("read_at"))


def text_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """:func:`raw_lines` without ``read_at``, for jobs that do not use it and so need not move it."""
    return raw_lines(spark, tables_dir).drop("read_at")


def log_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The upload manifest, with ``uploaded_at`` as a UTC instant."""
    df = read_instants(spark, tables_dir, "log_files")
    return df.withColumn("uploaded_at", utc_instant(df["uploaded_at"], df.schema["uploaded_at"].dataType))


def api_requests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Process and download calls, with ``requested_at`` as a UTC instant."""
    df = read_instants(spark, tables_dir, "api_requests")
    return df.withColumn("requested_at", utc_instant(df["requested_at"], df.schema["requested_at"].dataType))


def services(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The service catalogue."""
    return read_table(spark, tables_dir, "services")


#: Where in the code an entry was written.
LOCATION = ["class_name", "class_line"]


def parsed(spark: SparkSession, tables_dir: str, compat: bool = False) -> entry_ops.ParsedLogs:
    """One shared parse of ``log_lines``."""
    return entry_ops.ParsedLogs(raw_lines(spark, tables_dir), compat=compat)


def located(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct lines with their kind and owning header."""
    return parsed(spark, tables_dir).located


def entries(spark: SparkSession, tables_dir: str, compat: bool = False) -> DataFrame:
    """Assembled entries with the internal ``ts`` and ``tb`` columns."""
    return parsed(spark, tables_dir, compat).entries


def timed(spark: SparkSession, tables_dir: str, compat: bool = False) -> DataFrame:
    """Entries with ``ts``, ``next_ts`` and ``time_diff_ms``."""
    return timing.timed_entries(parsed(spark, tables_dir, compat))


def headers(spark: SparkSession, tables_dir: str, persist: bool = False) -> DataFrame:
    """Entries without their messages."""
    return header_ops.entry_headers(raw_lines(spark, tables_dir), persist)


def timed_headers(
    spark: SparkSession, tables_dir: str, persist: bool = False, fields: Sequence[str] = header_ops.OTHER_FIELDS
) -> DataFrame:
    """Entries with only the given header fields, their thread and times, ``next_ts`` and ``time_diff_ms``."""
    return header_ops.timed_headers(raw_lines(spark, tables_dir), persist, fields)


# DuckDB SQL stating the parsing rules over the ``log_lines`` view, as common table
# expressions: distinct lines with their kind and owning header, header fields, entries and
# timed entries.  Queries append their own SELECT after ``WITH`` and these definitions.
PARSED_LOGS_SQL = r"""
lines AS (
  SELECT source, line_number, any_value(line) AS line, any_value(read_at) AS read_at
  FROM log_lines GROUP BY source, line_number
),
cut AS (
  SELECT *,
    regexp_matches(line, '^[^ ]* [^ ]* [^ ]* [^ ]* [^ ]* [^ ]* ') AS seven,
    regexp_extract(line, '^([^ ]*) ([^ ]*) ([^ ]*) ([^ ]*) ([^ ]*) ([^ ]*) (.*)$',
                   ['p1', 'p2', 'p3', 'p4', 'p5', 'p6', 'rest']) AS p
  FROM lines
),
kinds AS (
  SELECT *, CASE
    WHEN starts_with(line, '[') AND seven AND length(p.p3) >= 1 AND length(p.p4) >= 2
         AND length(p.p5) >= 2 AND length(p.p6) >= 2
         AND instr(p.rest, ':') >= 7 AND contains(p.rest, ' - ') THEN 'header'
    WHEN starts_with(line, '[') THEN 'malformed'
    ELSE 'continuation' END AS kind
  FROM cut
),
owned AS (
  SELECT *, max(CASE WHEN kind = 'header' THEN line_number END)
              OVER (PARTITION BY source ORDER BY line_number ROWS UNBOUNDED PRECEDING) AS owner
  FROM kinds
),
headers AS (
  SELECT source, line_number, read_at,
    substring(p.p1, 2) || ' ' || p.p2 AS ts_text,
    substring(p.p3, 1, length(p.p3) - 1) AS zone,
    substring(p.p4, 2, length(p.p4) - 2) AS thread,
    substring(p.p5, 2, length(p.p5) - 2) AS ip,
    substring(p.p6, 2, length(p.p6) - 2) AS account_id,
    regexp_replace(substring(p.rest, 1, 5), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS log_level,
    regexp_replace(substring(p.rest, 7, instr(p.rest, ':') - 7), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS class_name,
    regexp_replace(CASE WHEN instr(after_colon, ' - ') > 0
                        THEN substring(after_colon, 1, instr(after_colon, ' - ') - 1)
                        ELSE after_colon END, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS class_line,
    substring(p.rest, instr(p.rest, ' - ') + 3) AS raw_message
  FROM (SELECT *, substring(p.rest, instr(p.rest, ':') + 1) AS after_colon FROM owned WHERE kind = 'header')
),
tails AS (
  SELECT source, owner AS line_number,
         string_agg(chr(10) || replace(line, '"', ''), '' ORDER BY line_number) AS tail,
         sum(length(line) - length(replace(line, '"', ''))) AS tail_quotes
  FROM owned WHERE kind = 'continuation' AND owner IS NOT NULL GROUP BY source, owner
),
entries AS (
  SELECT h.source, h.line_number, ts_text, zone, thread, ip, account_id, log_level, class_name, class_line,
    replace(raw_message, '"', '') || coalesce(tail, '') AS message,
    length(raw_message) - length(replace(raw_message, '"', '')) + coalesce(tail_quotes, 0) AS quotes_removed,
    read_at,
    CASE WHEN regexp_matches(ts_text, '^\d{2}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}:\d{1,3}$')
         THEN try_cast('20' || substring(ts_text, 7, 2) || '-' || substring(ts_text, 1, 2) || '-'
                       || substring(ts_text, 4, 2) || ' ' || substring(ts_text, 10, 8) || '.'
                       || substring(ts_text, 19) AS TIMESTAMP) END AS ts
  FROM headers h LEFT JOIN tails t USING (source, line_number)
),
timed AS (
  SELECT *, epoch_ms(next_ts) - epoch_ms(ts) AS time_diff_ms FROM (
    SELECT *, CASE WHEN ts IS NOT NULL THEN lead(ts) OVER (
      PARTITION BY source, thread, ts IS NULL ORDER BY ts, line_number) END AS next_ts
    FROM entries)
)
"""
