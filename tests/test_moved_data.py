"""How much jobs move and write: small linking tables, stored rows without unused fields, few files a batch."""

from __future__ import annotations

import glob
import re
import tempfile
from datetime import datetime, timedelta

import pytest

from logtiming.operators.headers import first_of_bucket, header_rows, with_time_bucket
from logtiming.plans import analytics, process
from logtiming.session import read_instants
from logtiming.sources import reports

LINES = "source string, line_number bigint, line string, host string, read_at timestamp"
START = datetime(2025, 4, 1)


def _steady_thread(entries: int, every: timedelta) -> list[tuple]:
    """Lines made up for the test: one thread that writes at a steady pace and is read at once."""
    times = [START + n * every for n in range(entries)]
    head = "[{:%m-%d-%y %H:%M:%S}:000 UTC] [main] [ip] [a] INFO  c.A:1 - m"
    return [("/s/x.log", n, head.format(at), "h", at) for n, at in enumerate(times, start=1)]


def test_few_entries_open_a_time_bucket(spark):
    lines = spark.createDataFrame(_steady_thread(1800, timedelta(seconds=2)), LINES)
    assert first_of_bucket(with_time_bucket(header_rows(lines))).count() <= 10


def test_headers_are_picked_without_splitting_lines(spark, capsys):
    lines = spark.createDataFrame(_steady_thread(1, timedelta(seconds=1)), LINES)
    header_rows(lines).explain("extended")
    filters = re.findall(r"Filter [^\n]*", capsys.readouterr().out.split("== Optimized Logical Plan ==")[1])
    assert filters and not any("split(" in condition for condition in filters)


@pytest.mark.parametrize(
    "job",
    [
        analytics.gap_percentiles,
        analytics.stall_transitions,
        analytics.stall_forecast,
        analytics.global_top_stalls,
    ],
)
def test_timed_headers_are_stored_without_unused_fields(spark, small_tables, capsys, job):
    spark.catalog.clearCache()
    job(spark, small_tables).explain("formatted")
    stored = re.findall(r"\) InMemoryRelation\b[^\n]*\n(?:Input|Arguments)[^\n]*", capsys.readouterr().out)
    assert stored and not any(re.search(r"\b(account_id|ip|zone|ts_text)#", node) for node in stored)


def test_legacy_reports_move_no_reading_times(spark, small_tables, capsys):
    spark.catalog.clearCache()
    process.write_reports_compat(spark, small_tables).explain("formatted")
    scans = re.findall(r"ReadSchema: [^\n]*", capsys.readouterr().out)
    assert any("line_number" in scan for scan in scans) and not any("read_at" in scan for scan in scans)


def test_no_task_reads_a_whole_large_report(spark):
    row = (0, "", "t", "", "", "", "", "m", "r")
    rows = spark.createDataFrame([(n, *row) for n in range(1, 900_000, 100_000)], reports.REPORT_SCHEMA)
    root = tempfile.mkdtemp(prefix="reports-")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        reports.write_reports(rows, root)
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    assert len(glob.glob(f"{root}/report=r/*.csv")) > 1


def test_stored_times_are_read_as_utc_instants(spark, tmp_path):
    spark.sql("select timestamp_ntz'2025-03-30 02:30:00.123456' as at, 1 as n").write.parquet(f"{tmp_path}/t.parquet")
    table = read_instants(spark, str(tmp_path), "t")
    zone = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "Europe/Berlin")
        assert table.selectExpr("unix_micros(at)", "n").first() == (1743301800123456, 1)
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
