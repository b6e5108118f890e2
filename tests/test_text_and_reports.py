"""Text log files in, CSV reports out: line numbering, landing, and exact report round trips."""

from __future__ import annotations

import os
import tempfile

from log_tables import files_of, lines_of
from logs import INTERLEAVED, TIES
from pyspark.sql import functions as F

from logtiming.functions.times import java_double_text
from logtiming.operators.entries import ParsedLogs
from logtiming.plans.process import merge_new_files, process_files, summary_of
from logtiming.sources import reports


def _write_logs(folder: str, files: dict[str, bytes]) -> list[str]:
    paths = []
    for name, content in files.items():
        path = os.path.join(folder, name)
        os.makedirs(os.path.dirname(path), exist_ok=True)
        with open(path, "wb") as handle:
            handle.write(content)
        paths.append(path)
    return paths


# Log texts made up for the tests: a byte-order mark, carriage returns, blank lines and a very long line.
TEXTS = {
    "a/app one.log": ("﻿" + INTERLEAVED + "\n").encode(),
    "b/ties.log": ("\r\n".join(TIES.split("\n")) + "\r\n").encode(),
    "c/blank.log": b"\n\nx\n\n",
    "d/long.log": ("y" * 5000 + "\n" + "z\n" * 300).encode(),
}


def _expected_lines():
    out = {}
    for name, raw in TEXTS.items():
        body = raw.decode().lstrip("﻿").replace("\r\n", "\n")
        out[name] = body[:-1].split("\n")
    return out


def _report_table(spark, texts):
    lines = lines_of(spark, texts)
    files = files_of(spark, {s: s.rsplit("/", 1)[1] for s in texts})
    parsed = ParsedLogs(lines)
    result, timed = summary_of(parsed, files, compat=False)
    return reports.report_rows(timed, result.select("source", "report"))


def test_reports_round_trip_exactly(spark):
    # Made up for the test: quotes, commas, tabs, non-ASCII text and empty fields.
    odd = (
        '[04-01-25 10:00:00:000 UTC] [t] [ip] [] INFO  c.A:1 -  spaced, "quoted", tab\there ü 😀 \n'
        "  indented continuation, with comma\n"
        "[04-01-25 10:00:01:000 UTC] [t] [ip] [a] INFO  c.A:2 - "
    )
    rows = _report_table(spark, {"/logs/odd.log": odd})
    root = tempfile.mkdtemp(prefix="reports-")
    reports.write_reports(rows, root)
    back = {r.lineNumber: r.asDict() for r in reports.read_report(spark, root).collect()}
    for r in rows.collect():
        want = r.asDict()
        have = back[r.lineNumber]
        for name, value in want.items():
            assert have[name] == (None if value == "" else value), name


def test_rewriting_one_report_leaves_the_others(spark):
    root = tempfile.mkdtemp(prefix="reports-")
    reports.write_reports(_report_table(spark, {"/logs/a.log": INTERLEAVED, "/logs/b.log": TIES}), root)
    before = reports.read_report(spark, root).groupBy("report").count().collect()
    reports.write_reports(_report_table(spark, {"/logs/b.log": TIES.split("\n")[0]}), root)
    after = {r.report: r["count"] for r in reports.read_report(spark, root).groupBy("report").count().collect()}
    assert {r.report: r["count"] for r in before} == {"a": 6, "b": 4}
    assert after == {"a": 6, "b": 1}


def test_process_job_writes_summary_reports_and_rejects(spark):
    texts = {"/logs/a.log": INTERLEAVED, "/logs/a.txt": TIES, "/logs/c.log": TIES}
    lines = lines_of(spark, texts, copies=True)
    files = files_of(spark, {s: s.rsplit("/", 1)[1] for s in texts})
    out = tempfile.mkdtemp(prefix="process-") + "/run"
    result = {r.source: r for r in process_files(spark, lines, files, out).collect()}
    assert result["/logs/a.log"].report is None and result["/logs/a.txt"].report is None
    assert result["/logs/c.log"].report == "c"
    written = {r.report for r in reports.read_report(spark, f"{out}/reports").select("report").distinct().collect()}
    assert written == {"c"}
    assert spark.read.parquet(f"{out}/rejects").count() == 0


def test_compat_report_files_are_single_and_trimmed(spark):
    lines = lines_of(spark, {"/logs/m.log": "[04-01-25 10:00:00:000 UTC] [t] [ip] [a] INFO  c.A:1 -   padded  \n[oops\ntail"})
    files = files_of(spark, {"/logs/m.log": "m.log"})
    result, timed = summary_of(ParsedLogs(lines, compat=True), files, compat=True)
    rows = reports.report_rows(timed, result.select("source", "report"), extra=["copy"])
    root = tempfile.mkdtemp(prefix="compat-")
    reports.write_reports_single_file(rows, root)
    folder = os.path.join(root, "report=m")
    assert len([f for f in os.listdir(folder) if f.endswith(".csv")]) == 1
    seen = {(r.lineNumber, r.copy): r.message for r in reports.as_compat_reader_sees(rows).collect()}
    assert seen == {(1, 0): "padded", (1, 1): "padded  \ntail"}
    assert [r.message for r in reports.read_report(spark, root, compat=True).orderBy(F.col("message")).collect()] == [
        "padded",
        "padded  \ntail",
    ]


def test_sentences_print_doubles_as_the_jvm_does(spark):
    df = spark.createDataFrame([(4000,), (10_000_000,), (2_569_828_558,), (9_999_999,)], "v bigint")
    got = [r[0] for r in df.select(java_double_text(F.col("v"))).collect()]
    assert got == ["4000.0", "1.0E7", "2.569828558E9", "9999999.0"]


def test_merging_new_files_twice_changes_nothing(spark):
    texts = {"/m/a.log": INTERLEAVED, "/m/b.log": TIES, "/m/b.txt": TIES}
    lines = lines_of(spark, texts)
    files = files_of(spark, {s: s.rsplit("/", 1)[1] for s in texts})
    old = files.where("source != '/m/b.txt'")
    new = files.where("source = '/m/b.txt'")
    root = tempfile.mkdtemp(prefix="merge-")
    report_root = f"{root}/reports"
    initial = process_files(spark, lines, old, f"{root}/initial", report_root)
    written = {r.report for r in initial.where("report is not null").collect()}
    assert written == {"a", "b"}
    once = merge_new_files(spark, initial, lines, new, files, f"{root}/m1", report_root, written)
    twice = merge_new_files(spark, once, lines, new, files, f"{root}/m2", report_root, written)
    full = process_files(spark, lines, files, f"{root}/full", f"{root}/full-reports")
    assert sorted(tuple(r) for r in once.collect()) == sorted(tuple(r) for r in full.collect())
    assert sorted(tuple(r) for r in twice.collect()) == sorted(tuple(r) for r in once.collect())
    kept = {r.report for r in reports.read_report(spark, report_root).select("report").distinct().collect()}
    assert kept == {"a"}
