"""Analytics jobs over parsed logs.  Each takes ``(spark, tables_dir)`` and returns a DataFrame."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from logtiming.operators import activity, approx, graph, insights, metrics, rollups
from logtiming.operators import summary as summary_ops
from logtiming.operators.entries import ParsedLogs
from logtiming.plans import logs
from logtiming.plans.process import SUMMARY_CTES_SQL


def line_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Physical lines of every uploaded file, empty files included."""
    return metrics.line_count(logs.raw_lines(spark, tables_dir), logs.log_files(spark, tables_dir))


def thread_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Entries and total gap time per thread of each file."""
    return metrics.thread_totals(logs.headers(spark, tables_dir))


def message_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Occurrences of each exact message per file."""
    return metrics.message_counts(logs.entries(spark, tables_dir))


def top_thread(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per file, the thread with the largest total gap time."""
    return metrics.top_thread(metrics.thread_totals(logs.headers(spark, tables_dir)))


def top_message(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per file, the most frequent message."""
    return metrics.top_message(metrics.message_counts(logs.entries(spark, tables_dir)))


def longest_stall(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per file, the longest single gap and the line of the entry where the thread stopped."""
    return metrics.longest_stall(logs.timed_headers(spark, tables_dir, fields=()))


def top_threads_k(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten threads with the largest total gap time in each file."""
    return metrics.top_threads_k(metrics.thread_totals(logs.headers(spark, tables_dir)), 10)


def top_messages_k(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten most frequent messages in each file."""
    return metrics.top_messages_k(metrics.message_counts(logs.entries(spark, tables_dir)), 10)


def top_stalls_k(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten longest gaps in each file."""
    return metrics.top_stalls_k(logs.timed_headers(spark, tables_dir, fields=logs.LOCATION), 10)


def global_top_stalls(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The hundred longest gaps across all files."""
    return metrics.global_top_stalls(logs.timed_headers(spark, tables_dir, fields=()), 100)


def thread_spans(spark: SparkSession, tables_dir: str) -> DataFrame:
    """First and last time and elapsed span of each thread."""
    return activity.thread_spans(logs.headers(spark, tables_dir))


def thread_lifecycle(spark: SparkSession, tables_dir: str) -> DataFrame:
    """When each thread first and last wrote, how much, and how many errors."""
    return activity.thread_lifecycle(logs.headers(spark, tables_dir))


def level_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Entries per log level in each file."""
    return activity.level_counts(logs.entries(spark, tables_dir))


def class_line_hotspots(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Code locations where threads stop longest."""
    return activity.class_line_hotspots(logs.timed_headers(spark, tables_dir, fields=logs.LOCATION))


def stall_transitions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Time spent between consecutive code locations of a thread."""
    return activity.stall_transitions(logs.timed_headers(spark, tables_dir, fields=logs.LOCATION))


def out_of_order_entries(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Entries written after a later-stamped entry of the same thread."""
    return activity.out_of_order_entries(logs.headers(spark, tables_dir, persist=True))


def entries_per_minute(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-minute entry and error rate of each file."""
    return activity.entries_per_minute(logs.headers(spark, tables_dir))


def concurrent_threads(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Threads alive and writing in each active minute of each file."""
    return activity.concurrent_threads(logs.headers(spark, tables_dir, persist=True))


def idle_intervals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every interval where a thread stayed idle for at least a minute."""
    return activity.idle_intervals(logs.timed_headers(spark, tables_dir, fields=logs.LOCATION), 60_000)


def thread_sessions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Thread activity split into sessions at silences over thirty minutes."""
    return activity.thread_sessions(logs.timed_headers(spark, tables_dir, persist=True, fields=()), 1_800_000)


def error_bursts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Minutes in which a file wrote at least five errors."""
    return activity.error_bursts(logs.headers(spark, tables_dir), 5)


def duplicate_entries(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Entries a file repeats with the same thread, timestamp text and message."""
    return activity.duplicate_entries(logs.entries(spark, tables_dir))


def message_first_last_seen(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each exact message across all files: how often, where, first and last seen."""
    return activity.message_first_last_seen(logs.entries(spark, tables_dir))


def first_error_per_thread(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The first error of each thread of each file."""
    return activity.first_error_per_thread(logs.entries(spark, tables_dir))


def gap_percentiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact median, 90th and 99th percentile gap of each file."""
    return activity.gap_percentiles(logs.timed_headers(spark, tables_dir, persist=True, fields=()))


def late_shipped_entries(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Entries whose header reached the shipper more than an hour after the entry's time."""
    return activity.late_shipped_entries(logs.headers(spark, tables_dir), 3_600_000)


def zone_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Zone labels of each file's entries."""
    return activity.zone_mix(logs.headers(spark, tables_dir))


def account_activity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each named account's activity across all files."""
    return activity.account_activity(logs.headers(spark, tables_dir))


def exception_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stack traces by the exception named on their first line."""
    return activity.exception_counts(logs.entries(spark, tables_dir))


def stack_trace_depths(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many entries of each file carry a stack trace and how deep they go."""
    return activity.stack_trace_depths(logs.entries(spark, tables_dir))


def hourly_level_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Entries per log level and hour across all files."""
    return activity.hourly_level_counts(logs.headers(spark, tables_dir))


def thread_gap_histogram(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each file's gaps by order of magnitude."""
    return activity.thread_gap_histogram(logs.timed_headers(spark, tables_dir, fields=()))


def file_status_inventory(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Line kinds, entries, threads and status of every uploaded file."""
    lines = logs.raw_lines(spark, tables_dir)
    files = logs.log_files(spark, tables_dir)
    parsed = ParsedLogs(lines)
    timed = parsed.timed(persist=True)
    per_file = summary_ops.file_metrics(parsed.base, timed, timed)
    status = summary_ops.summarize_files(files, per_file)
    return rollups.file_status_inventory(parsed.located, timed, files, status)


def report_name_collisions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Uploaded files whose reports would overwrite each other."""
    return summary_ops.report_name_collisions(logs.log_files(spark, tables_dir))


def service_stall_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Entries, gap time and worst stall per service."""
    return rollups.service_stall_summary(
        logs.raw_lines(spark, tables_dir),
        logs.timed_headers(spark, tables_dir, fields=["log_level"]),
        logs.log_files(spark, tables_dir),
        logs.services(spark, tables_dir),
    )


def team_error_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Error entries and stack traces per owning team."""
    return rollups.team_error_summary(
        logs.entries(spark, tables_dir), logs.log_files(spark, tables_dir), logs.services(spark, tables_dir)
    )


def host_activity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Log volume, errors and gap time per uploading host."""
    return rollups.host_activity(
        logs.raw_lines(spark, tables_dir),
        logs.timed_headers(spark, tables_dir, fields=["log_level"]),
        logs.log_files(spark, tables_dir),
    )


def malformed_rate_by_service(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Malformed and preamble lines per service."""
    return rollups.malformed_rate_by_service(
        logs.located(spark, tables_dir), logs.log_files(spark, tables_dir), logs.services(spark, tables_dir)
    )


def approx_gap_percentiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated median, 90th and 99th percentile gap of each file."""
    return approx.approx_gap_percentiles(logs.timed_headers(spark, tables_dir, fields=()))


def approx_distinct_threads(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated distinct threads per service."""
    return approx.approx_distinct_threads(logs.headers(spark, tables_dir), logs.log_files(spark, tables_dir))


def approx_distinct_accounts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated distinct accounts per file."""
    return approx.approx_distinct_accounts(logs.headers(spark, tables_dir))


def approx_top_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Messages holding more than one percent of all entries."""
    return approx.approx_top_messages(logs.entries(spark, tables_dir))


def account_ip_components(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Accounts grouped into components linked by shared client addresses."""
    return graph.account_ip_components(logs.headers(spark, tables_dir))


def gap_anomalies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Gaps far above the normal gap of their code location."""
    return insights.gap_anomalies(logs.timed_headers(spark, tables_dir, persist=True, fields=logs.LOCATION))


def message_templates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Messages grouped into templates by masking their variable parts."""
    return insights.message_templates(logs.entries(spark, tables_dir))


def stall_forecast(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per service, the code locations and threads most likely to stall next, checked on held-out time."""
    return insights.stall_forecast(logs.timed_headers(spark, tables_dir, persist=True, fields=logs.LOCATION), logs.log_files(spark, tables_dir))


def sampled_entries(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A reproducible one-percent sample of entries."""
    return approx.sampled_entries(logs.entries(spark, tables_dir), 0.01, 42)


# DuckDB SQL restating each job's result over the input tables (see logs.PARSED_LOGS_SQL).
_WITH = "WITH " + logs.PARSED_LOGS_SQL + ","

LINE_COUNTS_SQL = """
SELECT f.source, coalesce(c.n, 0)::BIGINT AS line_count
FROM log_files f LEFT JOIN (
  SELECT source, count(DISTINCT line_number) AS n FROM log_lines GROUP BY source
) c USING (source)
"""

THREAD_TOTALS_SQL = _WITH + """
totals AS (
  SELECT source, thread, count(*) AS entries, sum(time_diff_ms)::BIGINT AS total_time_diff_ms
  FROM timed GROUP BY source, thread
)
SELECT * FROM totals
"""

MESSAGE_COUNTS_SQL = _WITH + """
counts AS (SELECT source, message, count(*) AS count FROM entries GROUP BY source, message)
SELECT * FROM counts
"""

TOP_THREADS_SQL = _WITH + """
totals AS (
  SELECT source, thread, count(*) AS entries, sum(time_diff_ms)::BIGINT AS total
  FROM timed GROUP BY source, thread
),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY source ORDER BY total DESC, thread) AS r
  FROM totals WHERE total IS NOT NULL
)
SELECT source, thread AS top_thread, total AS top_thread_ms FROM ranked WHERE r = 1
"""

TOP_MESSAGES_SQL = _WITH + """
counts AS (SELECT source, message, count(*) AS c FROM entries GROUP BY source, message),
ranked AS (SELECT *, row_number() OVER (PARTITION BY source ORDER BY c DESC, message) AS r FROM counts)
SELECT source, message AS top_message, c AS top_message_count FROM ranked WHERE r = 1
"""

LONGEST_STALLS_SQL = _WITH + """
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY source ORDER BY time_diff_ms DESC, line_number) AS r
  FROM timed WHERE time_diff_ms IS NOT NULL
)
SELECT source, line_number AS stall_line, thread AS stall_thread, time_diff_ms AS stall_ms FROM ranked WHERE r = 1
"""

TOP_THREADS_K_SQL = _WITH + """
totals AS (
  SELECT source, thread, count(*) AS entries, sum(time_diff_ms)::BIGINT AS total_time_diff_ms
  FROM timed GROUP BY source, thread
),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY source ORDER BY total_time_diff_ms DESC, thread)::INT AS rank
  FROM totals WHERE total_time_diff_ms IS NOT NULL
)
SELECT source, rank, thread, total_time_diff_ms, entries FROM ranked WHERE rank <= 10
"""

TOP_MESSAGES_K_SQL = _WITH + """
counts AS (SELECT source, message, count(*) AS count FROM entries GROUP BY source, message),
ranked AS (SELECT *, row_number() OVER (PARTITION BY source ORDER BY count DESC, message)::INT AS rank FROM counts)
SELECT source, rank, message, count FROM ranked WHERE rank <= 10
"""

TOP_STALLS_K_SQL = _WITH + """
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY source ORDER BY time_diff_ms DESC, line_number)::INT AS rank
  FROM timed WHERE time_diff_ms IS NOT NULL
)
SELECT source, rank, line_number, thread, class_name, class_line, ts, time_diff_ms FROM ranked WHERE rank <= 10
"""

GLOBAL_TOP_STALLS_SQL = _WITH + """
ranked AS (
  SELECT *, row_number() OVER (ORDER BY time_diff_ms DESC, source, line_number)::INT AS rank
  FROM timed WHERE time_diff_ms IS NOT NULL
)
SELECT rank, source, line_number, thread, time_diff_ms FROM ranked WHERE rank <= 100
"""

THREAD_SPANS_SQL = _WITH + """
spans AS (
  SELECT source, thread, min(ts) AS first_ts, max(ts) AS last_ts,
         CASE WHEN count(ts) > 1 THEN epoch_ms(max(ts)) - epoch_ms(min(ts)) END AS span_ms,
         count(*) AS entries, count(*) - count(ts) AS bad_ts_entries
  FROM entries GROUP BY source, thread
)
SELECT * FROM spans
"""

THREAD_LIFECYCLES_SQL = _WITH + """
life AS (
  SELECT source, thread, min(line_number) AS first_line, max(line_number) AS last_line,
         min(ts) AS first_ts, max(ts) AS last_ts, count(*) AS entries,
         count(*) FILTER (WHERE log_level = 'ERROR') AS errors, count(DISTINCT log_level) AS levels
  FROM entries GROUP BY source, thread
)
SELECT * FROM life
"""

LEVEL_COUNTS_SQL = _WITH + """
levels AS (
  SELECT source, log_level, count(*) AS entries, count(*) FILTER (WHERE contains(message, chr(10))) AS with_trace
  FROM entries GROUP BY source, log_level
)
SELECT * FROM levels
"""

CLASS_LINE_HOTSPOTS_SQL = _WITH + """
spots AS (
  SELECT class_name, class_line, count(*) AS entries, count(time_diff_ms) AS gaps,
         sum(time_diff_ms)::BIGINT AS total_gap_ms, max(time_diff_ms) AS max_gap_ms,
         count(DISTINCT source) AS sources
  FROM timed GROUP BY class_name, class_line
)
SELECT * FROM spots
"""

STALL_TRANSITIONS_SQL = _WITH + """
linked AS (
  SELECT *, lead(class_name) OVER w AS to_class, lead(class_line) OVER w AS to_line
  FROM entries WHERE ts IS NOT NULL
  WINDOW w AS (PARTITION BY source, thread ORDER BY ts, line_number)
),
gaps AS (
  SELECT l.class_name AS from_class, l.class_line AS from_line, l.to_class, l.to_line, t.time_diff_ms
  FROM linked l JOIN timed t USING (source, line_number) WHERE t.time_diff_ms IS NOT NULL
)
SELECT from_class, from_line, to_class, to_line, count(*) AS transitions,
       sum(time_diff_ms)::BIGINT AS total_ms, max(time_diff_ms) AS max_ms
FROM gaps GROUP BY ALL
"""

OUT_OF_ORDER_SQL = _WITH + """
prev AS (
  SELECT source, line_number, thread, ts,
         lag(line_number) OVER w AS prev_line, lag(ts) OVER w AS prev_ts
  FROM entries WHERE ts IS NOT NULL
  WINDOW w AS (PARTITION BY source, thread ORDER BY line_number)
)
SELECT source, line_number, thread, ts, prev_line, prev_ts, epoch_ms(prev_ts) - epoch_ms(ts) AS behind_ms
FROM prev WHERE ts < prev_ts
"""

ENTRIES_PER_MINUTE_SQL = _WITH + """
per_minute AS (
  SELECT source, date_trunc('minute', ts) AS minute, count(*) AS entries,
         count(*) FILTER (WHERE log_level = 'ERROR') AS errors, count(DISTINCT thread) AS threads
  FROM entries WHERE ts IS NOT NULL GROUP BY ALL
)
SELECT * FROM per_minute
"""

CONCURRENT_THREADS_SQL = _WITH + """
readable AS (SELECT source, thread, date_trunc('minute', ts) AS minute FROM entries WHERE ts IS NOT NULL),
spans AS (SELECT source, thread, min(minute) AS m1, max(minute) AS m2 FROM readable GROUP BY ALL),
writers AS (SELECT source, minute, count(DISTINCT thread) AS writers FROM readable GROUP BY ALL)
SELECT w.source, w.minute,
       (SELECT count(*) FROM spans s WHERE s.source = w.source AND w.minute BETWEEN s.m1 AND s.m2) AS alive,
       w.writers
FROM writers w
"""

IDLE_INTERVALS_SQL = _WITH + """
idle AS (
  SELECT source, thread, line_number, class_name, class_line, ts, next_ts, time_diff_ms
  FROM timed WHERE time_diff_ms >= 60000
)
SELECT * FROM idle
"""

THREAD_SESSIONS_SQL = _WITH + """
ordered AS (
  SELECT source, thread, ts, line_number,
         lag(ts) OVER (PARTITION BY source, thread ORDER BY ts, line_number) AS prev_ts
  FROM entries WHERE ts IS NOT NULL
),
flagged AS (
  SELECT *, sum(CASE WHEN prev_ts IS NULL OR epoch_ms(ts) - epoch_ms(prev_ts) > 1800000 THEN 1 ELSE 0 END)
              OVER (PARTITION BY source, thread ORDER BY ts, line_number ROWS UNBOUNDED PRECEDING) AS session
  FROM ordered
)
SELECT source, thread, session::INT AS session, min(ts) AS start_ts, max(ts) AS end_ts, count(*) AS entries,
       arg_min(line_number, (ts, line_number)) AS first_line
FROM flagged GROUP BY source, thread, session
"""

ERROR_BURSTS_SQL = _WITH + """
bursts AS (
  SELECT source, date_trunc('minute', ts) AS minute, count(*) AS errors, count(DISTINCT thread) AS threads,
         min(line_number) AS first_line
  FROM entries WHERE ts IS NOT NULL AND log_level = 'ERROR' GROUP BY ALL HAVING count(*) >= 5
)
SELECT * FROM bursts
"""

DUPLICATE_ENTRIES_SQL = _WITH + """
dups AS (
  SELECT source, thread, ts_text, message, count(*) AS copies, min(line_number) AS first_line,
         max(line_number) AS last_line
  FROM entries GROUP BY ALL HAVING count(*) >= 2
)
SELECT * FROM dups
"""

MESSAGE_FIRST_LAST_SQL = _WITH + """
seen AS (
  SELECT message, count(*) AS entries, count(DISTINCT source) AS sources, min(ts) AS first_ts, max(ts) AS last_ts
  FROM entries GROUP BY message
)
SELECT * FROM seen
"""

FIRST_ERRORS_SQL = _WITH + """
errs AS (
  SELECT *, row_number() OVER (PARTITION BY source, thread ORDER BY ts NULLS LAST, line_number) AS r,
         count(*) OVER (PARTITION BY source, thread) AS errors
  FROM entries WHERE log_level = 'ERROR'
)
SELECT source, thread, line_number, ts, message, errors FROM errs WHERE r = 1
"""

GAP_PERCENTILES_SQL = _WITH + """
g AS (
  SELECT source, time_diff_ms AS v, row_number() OVER (PARTITION BY source ORDER BY time_diff_ms) AS rn,
         count(*) OVER (PARTITION BY source) AS n
  FROM timed WHERE time_diff_ms IS NOT NULL
)
SELECT source, any_value(n) AS gaps,
       min(v) FILTER (WHERE rn >= (n * 50 + 99) // 100) AS p50,
       min(v) FILTER (WHERE rn >= (n * 90 + 99) // 100) AS p90,
       min(v) FILTER (WHERE rn >= (n * 99 + 99) // 100) AS p99,
       max(v) AS max_gap
FROM g GROUP BY source
"""

LATE_ENTRIES_SQL = _WITH + """
late AS (
  SELECT source, line_number, thread, ts, read_at, (epoch_us(read_at) - epoch_us(ts)) // 1000 AS lag_ms
  FROM entries WHERE epoch_us(read_at) - epoch_us(ts) > 3600000000
)
SELECT * FROM late
"""

ZONE_MIX_SQL = _WITH + """
zones AS (SELECT source, zone, count(*) AS entries, min(line_number) AS first_line FROM entries GROUP BY ALL)
SELECT * FROM zones
"""

ACCOUNT_ACTIVITY_SQL = _WITH + """
acts AS (
  SELECT account_id, count(*) AS entries, count(DISTINCT source) AS sources,
         count(DISTINCT (source, thread)) AS threads, count(*) FILTER (WHERE log_level = 'ERROR') AS errors,
         min(ts) AS first_ts, max(ts) AS last_ts
  FROM entries WHERE account_id NOT IN ('', '-') GROUP BY account_id
)
SELECT * FROM acts
"""

EXCEPTION_COUNTS_SQL = _WITH + r"""
traced AS (
  SELECT source, log_level,
         regexp_replace(split_part(split_part(message, chr(10), 2), ': ', 1),
                        '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS exception
  FROM entries WHERE contains(message, chr(10))
)
SELECT exception, count(*) AS entries, count(DISTINCT source) AS sources,
       count(*) FILTER (WHERE log_level = 'ERROR') AS errors
FROM traced WHERE exception <> '' GROUP BY exception
"""

STACK_TRACE_DEPTHS_SQL = _WITH + """
per_entry AS (
  SELECT source, line_number,
         len(list_filter(string_split(message, chr(10))[2:], lambda x: starts_with(x, chr(9) || 'at '))) AS frames
  FROM entries
),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY source ORDER BY frames DESC, line_number) AS r FROM per_entry
)
SELECT source, count(*) FILTER (WHERE frames > 0) AS with_trace, sum(frames)::BIGINT AS frames,
       max(frames)::BIGINT AS max_frames,
       CASE WHEN max(frames) > 0 THEN min(line_number) FILTER (WHERE r = 1) END AS deepest_line
FROM ranked GROUP BY source
"""

HOURLY_LEVELS_SQL = _WITH + """
hourly AS (
  SELECT date_trunc('hour', ts) AS hour, log_level, count(*) AS entries, count(DISTINCT source) AS sources
  FROM entries WHERE ts IS NOT NULL GROUP BY ALL
)
SELECT * FROM hourly
"""

GAP_HISTOGRAM_SQL = _WITH + """
hist AS (
  SELECT source, CASE WHEN time_diff_ms = 0 THEN 0 ELSE (10 ** (length(time_diff_ms::VARCHAR) - 1))::BIGINT END
           AS bucket_ms,
         count(*) AS gaps, sum(time_diff_ms)::BIGINT AS total_ms
  FROM timed WHERE time_diff_ms IS NOT NULL GROUP BY ALL
)
SELECT * FROM hist
"""

REPORT_COLLISIONS_SQL = """
SELECT regexp_replace(file_name, '\\.[^.]*$', '') AS report, count(*) AS files, list_sort(list(source)) AS sources
FROM log_files GROUP BY ALL HAVING count(*) >= 2
"""

TEAM_ERRORS_SQL = _WITH + """
teamed AS (
  SELECT s.team, e.log_level, e.message FROM entries e
  JOIN log_files f USING (source) JOIN services s USING (service_id)
)
SELECT team, count(*) AS entries, count(*) FILTER (WHERE log_level = 'ERROR') AS errors,
       count(*) FILTER (WHERE contains(message, chr(10))) AS traces,
       (count(*) FILTER (WHERE log_level = 'ERROR'))::DOUBLE / count(*) AS error_share
FROM teamed GROUP BY team
"""

SERVICE_STALLS_SQL = _WITH + """
per_file AS (
  SELECT f.service_id, f.source, count(t.line_number) AS entries, sum(t.time_diff_ms) AS total,
         max(t.time_diff_ms) AS mx
  FROM log_files f LEFT JOIN timed t USING (source) GROUP BY f.service_id, f.source
),
worst AS (
  SELECT f.service_id, t.source, t.line_number, row_number() OVER (
    PARTITION BY f.service_id ORDER BY t.time_diff_ms DESC, t.source, t.line_number) AS r
  FROM timed t JOIN log_files f USING (source) WHERE t.time_diff_ms IS NOT NULL
)
SELECT s.service_id, s.service, count(p.source) AS files, coalesce(sum(p.entries), 0)::BIGINT AS entries,
       sum(p.total)::BIGINT AS total_gap_ms, max(p.mx) AS max_stall_ms,
       any_value(w.source) AS worst_source, any_value(w.line_number) AS worst_line
FROM services s LEFT JOIN per_file p USING (service_id)
LEFT JOIN (SELECT * FROM worst WHERE r = 1) w ON w.service_id = s.service_id
GROUP BY s.service_id, s.service
"""

HOST_ACTIVITY_SQL = _WITH + """
per_file AS (
  SELECT f.host, f.source,
         (SELECT count(*) FROM lines l WHERE l.source = f.source) AS lines,
         count(t.line_number) AS entries, count(*) FILTER (WHERE t.log_level = 'ERROR') AS errors,
         sum(t.time_diff_ms) AS total, max(t.time_diff_ms) AS mx
  FROM log_files f LEFT JOIN timed t USING (source) GROUP BY f.host, f.source
)
SELECT host, count(*) AS files, sum(lines)::BIGINT AS lines, sum(entries)::BIGINT AS entries,
       sum(errors)::BIGINT AS errors, sum(total)::BIGINT AS total_gap_ms, max(mx) AS max_gap_ms
FROM per_file GROUP BY host
"""

MALFORMED_RATES_SQL = _WITH + """
per_file AS (
  SELECT source, count(*) AS lines, count(*) FILTER (WHERE kind = 'malformed') AS malformed,
         count(*) FILTER (WHERE owner IS NULL) AS preamble
  FROM owned GROUP BY source
),
per_service AS (
  SELECT f.service_id, sum(lines) AS lines, sum(malformed) AS malformed, sum(preamble) AS preamble
  FROM log_files f JOIN per_file p USING (source) GROUP BY f.service_id
)
SELECT s.service_id, s.service, coalesce(lines, 0)::BIGINT AS lines, coalesce(malformed, 0)::BIGINT AS malformed,
       coalesce(preamble, 0)::BIGINT AS preamble,
       CASE WHEN lines > 0 THEN malformed::DOUBLE / lines END AS malformed_rate
FROM services s LEFT JOIN per_service USING (service_id)
"""

FILE_STATUS_SQL = "WITH " + SUMMARY_CTES_SQL + """,
kinds_per_file AS (
  SELECT source, count(*) AS lines, count(*) FILTER (WHERE kind = 'header') AS headers,
         count(*) FILTER (WHERE kind = 'continuation') AS continuations,
         count(*) FILTER (WHERE kind = 'malformed') AS malformed, count(*) FILTER (WHERE owner IS NULL) AS preamble
  FROM owned GROUP BY source
),
entries_per_file AS (
  SELECT source, count(*) AS entries, count(DISTINCT thread) AS threads, count(*) - count(ts) AS bad_ts
  FROM entries GROUP BY source
)
SELECT f.source, coalesce(lines, 0)::BIGINT AS lines, coalesce(headers, 0)::BIGINT AS headers,
       coalesce(continuations, 0)::BIGINT AS continuations, coalesce(malformed, 0)::BIGINT AS malformed,
       coalesce(preamble, 0)::BIGINT AS preamble, coalesce(entries, 0)::BIGINT AS entries,
       coalesce(threads, 0)::BIGINT AS threads, coalesce(bad_ts, 0)::BIGINT AS bad_ts, s.status
FROM log_files f LEFT JOIN kinds_per_file USING (source) LEFT JOIN entries_per_file USING (source)
LEFT JOIN summary s USING (source)
"""

GAP_ANOMALIES_SQL = _WITH + """
g AS (SELECT source, line_number, class_name, class_line, time_diff_ms AS g FROM timed WHERE time_diff_ms IS NOT NULL),
r AS (
  SELECT *, row_number() OVER (PARTITION BY class_name, class_line ORDER BY g) AS rn,
         count(*) OVER (PARTITION BY class_name, class_line) AS n
  FROM g
),
med AS (SELECT class_name, class_line, any_value(n) AS n, min(g) FILTER (WHERE rn = (n + 1) // 2) AS m FROM r GROUP BY ALL),
dev AS (
  SELECT g.class_name, g.class_line, abs(g.g - med.m) AS d, med.n,
         row_number() OVER (PARTITION BY g.class_name, g.class_line ORDER BY abs(g.g - med.m)) AS rn
  FROM g JOIN med USING (class_name, class_line)
),
mad AS (SELECT class_name, class_line, min(d) FILTER (WHERE rn = (n + 1) // 2) AS mad FROM dev GROUP BY ALL)
SELECT g.source, g.line_number, g.class_name, g.class_line, g.g AS time_diff_ms, med.m AS median_ms, mad.mad AS mad_ms
FROM g JOIN med USING (class_name, class_line) JOIN mad USING (class_name, class_line)
WHERE med.n >= 20 AND g.g > med.m + 10 * greatest(mad.mad, 1)
"""
