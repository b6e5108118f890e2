"""Hand-derived results for small logs: assembly, fields, timing, ties, summaries."""

from __future__ import annotations

import pytest
from log_tables import files_of, lines_of
from logs import HEADER_CASES, HEADER_PREFIX, INTERLEAVED, MALFORMED_INSIDE, OUT_OF_ORDER, TIES
from pyspark.sql import functions as F

from logtiming.operators import lines as line_ops
from logtiming.operators import metrics, summary
from logtiming.operators.entries import ParsedLogs
from logtiming.plans.process import summary_of


def _timed(spark, text, compat=False, **kw):
    parsed = ParsedLogs(lines_of(spark, {"/logs/app.log": text}, copies=True), compat=compat, **kw)
    return parsed, parsed.timed()


def test_interleaved_threads(spark):
    parsed, timed = _timed(spark, INTERLEAVED)
    got = {r.line_number: (r.thread, r.time_diff_ms, r.message) for r in timed.collect()}
    assert got == {
        2: ("main", 1000, "Start"),
        3: ("worker-1", 3500, "Polling queue"),
        4: ("main", 3000, "Query failed - retry: 1\njava.sql.SQLException: timeout\n    at com.example.Db.run(Db.java:77)"),
        7: ("worker-1", None, "Polling queue"),
        8: ("worker-2", None, "Idle"),
        9: ("main", None, "Done"),
    }
    totals = {r.thread: r.total_time_diff_ms for r in metrics.thread_totals(parsed.entries).collect()}
    assert totals == {"main": 4000, "worker-1": 3500, "worker-2": None}
    worker2 = timed.where(F.col("line_number") == 8).first()
    assert (worker2.ip, worker2.account_id) == ("", "")


def test_interleaved_summary_sentences(spark):
    lines = lines_of(spark, {"/logs/app.log": INTERLEAVED})
    files = files_of(spark, {"/logs/app.log": "app.log"})
    result, _ = summary_of(ParsedLogs(lines), files, compat=False)
    row = summary.with_sentences(result).first()
    assert row.line_count == 9
    assert row.max_thread_execution == "Thread with maximum total time difference: main with total time taken: 4000.0 ms"
    assert row.most_frequent_message == "Log message printed maximum times: Polling queue with count: 2"
    assert row.max_thread_stop_time == "Maximum time a thread stopped at a line: 3 with time difference: 3500.0 ms"
    assert row.status == "ok"


def test_interleaved_summary_compat_counts_extra_line(spark):
    lines = lines_of(spark, {"/logs/app.log": INTERLEAVED})
    files = files_of(spark, {"/logs/app.log": "app.log"})
    result, _ = summary_of(ParsedLogs(lines, compat=True), files, compat=True)
    row = result.first()
    assert row.line_count == 10
    assert row.top_thread_ms == 4000.0


def test_malformed_line_inside_entry(spark):
    _, timed = _timed(spark, MALFORMED_INSIDE)
    got = sorted((r.line_number, r.message, r.time_diff_ms) for r in timed.collect())
    assert got == [(1, "first\ntail one\ntail two", 400), (5, "second", None)]
    rejected = line_ops.malformed_lines(ParsedLogs(lines_of(spark, {"/logs/app.log": MALFORMED_INSIDE})).located)
    assert [(r.line_number, r.entry_line) for r in rejected.collect()] == [(3, 1)]


def test_malformed_line_inside_entry_compat(spark):
    _, timed = _timed(spark, MALFORMED_INSIDE, compat=True)
    got = sorted((r.line_number, r.copy, r.message, r.time_diff_ms) for r in timed.collect())
    assert got == [
        (1, 0, "first\ntail one", 0.0),
        (1, 1, "first\ntail one\ntail two", 400.0),
        (5, 0, "second", None),
    ]


@pytest.mark.parametrize("rest,expected", HEADER_CASES)
def test_header_edge_cases(spark, rest, expected):
    lines = lines_of(spark, {"/logs/one.log": HEADER_PREFIX + rest})
    kinds = [r.kind for r in line_ops.classify_lines(lines).collect()]
    if expected is None:
        assert kinds == ["malformed"]
        return
    assert kinds == ["header"]
    row = line_ops.extract_fields(lines).first().asDict()
    for name, value in expected.items():
        assert row[name] == value, name


def test_timestamps_order_ties_and_bad_dates(spark):
    parsed, timed = _timed(spark, OUT_OF_ORDER)
    got = {r.line_number: r.time_diff_ms for r in timed.collect()}
    assert got == {1: None, 2: 0, 3: 2000, 4: None}
    totals = metrics.thread_totals(parsed.entries).first()
    assert totals.total_time_diff_ms == 2000


def test_timestamps_ignore_session_zone(spark):
    text = "\n".join(
        [
            "[03-09-25 01:30:00:000 EST] [t] [ip] [a] INFO  c.A:1 - before",
            "[03-09-25 03:30:00:000 EDT] [t] [ip] [a] INFO  c.A:2 - after",
        ]
    )
    previous = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        _, timed = _timed(spark, text)
        assert timed.where(F.col("line_number") == 1).first().time_diff_ms == 7_200_000
    finally:
        spark.conf.set("spark.sql.session.timeZone", previous)


def test_short_fraction_is_a_decimal(spark):
    text = "\n".join(
        [
            "[04-01-25 10:00:00:5 UTC] [t] [ip] [a] INFO  c.A:1 - half",
            "[04-01-25 10:00:01:050 UTC] [t] [ip] [a] INFO  c.A:2 - later",
        ]
    )
    _, timed = _timed(spark, text)
    assert timed.where(F.col("line_number") == 1).first().time_diff_ms == 550


def test_ties_go_to_smallest(spark):
    lines = lines_of(spark, {"/logs/ties.log": TIES})
    files = files_of(spark, {"/logs/ties.log": "ties.log"})
    row = summary_of(ParsedLogs(lines), files, compat=False)[0].first()
    assert (row.top_thread, row.top_message, row.stall_line) == ("a", "x", 1)


def test_degenerate_logs(spark):
    first_of_interleaved = INTERLEAVED.split("\n")[0]
    first_of_ties = TIES.split("\n")[0]
    texts = {"/logs/empty.log": "", "/logs/preamble.log": first_of_interleaved, "/logs/single.log": first_of_ties}
    lines = lines_of(spark, texts)
    files = files_of(spark, {s: s.rsplit("/", 1)[1] for s in texts})
    rows = {r.source: r for r in summary_of(ParsedLogs(lines), files, compat=False)[0].collect()}
    empty, preamble, single = rows["/logs/empty.log"], rows["/logs/preamble.log"], rows["/logs/single.log"]
    assert (empty.line_count, empty.status, empty.top_thread, empty.report) == (0, "no_entries", None, None)
    assert (preamble.line_count, preamble.status, preamble.top_message) == (1, "no_entries", None)
    assert (single.line_count, single.status) == (1, "no_gaps")
    assert (single.top_message, single.top_message_count, single.stall_ms) == ("y", 1, None)
    assert single.report == "single"


def test_report_names_and_collisions(spark):
    files = files_of(
        spark,
        {"/u/a/x.log": "x.log", "/u/b/x.txt": "x.txt", "/u/c/y.log.1": "y.log.1", "/u/d/Z": "Z", "/u/e/.log": ".log"},
    )
    names = {r.source: r.report for r in summary.report_names(files).collect()}
    assert names == {"/u/a/x.log": None, "/u/b/x.txt": None, "/u/c/y.log.1": "y.log", "/u/d/Z": "Z", "/u/e/.log": ""}
    clashes = summary.report_name_collisions(files).collect()
    assert [(r.report, r.files, list(r.sources)) for r in clashes] == [("x", 2, ["/u/a/x.log", "/u/b/x.txt"])]
