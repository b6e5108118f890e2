"""Runs that are stopped, repeated or given changed files, and reports as single files."""

from __future__ import annotations

import csv
import os
from collections import Counter

import bruteforce as bf
import pytest
from log_tables import files_of, lines_of
from logs import INTERLEAVED, MALFORMED_INSIDE, OUT_OF_ORDER, TIES

from logtiming.plans import resumable
from logtiming.sources.reports import REPORT_COLUMNS

TEXTS = {"/l/a.log": INTERLEAVED, "/l/b.log": TIES, "/l/c.log": OUT_OF_ORDER, "/l/c.txt": TIES, "/l/d.log": "", "/l/e.log": MALFORMED_INSIDE}


def _manifest(spark, texts):
    return files_of(spark, {source: source.rsplit("/", 1)[1] for source in texts})


def _reports(spark, root):
    """Rows by report, as the ledger's readers see them, each row counted."""
    return Counter((r.source, r.report, r.lineNumber) for r in resumable.finished_reports(spark, root).collect())


def _expected(texts, reported):
    rows = [(s, n, line) for s, text in texts.items() if text for n, line in enumerate(text.split("\n"), 1)]
    return Counter((e["source"], reported[e["source"]], e["line_number"]) for e in bf.entries(rows) if reported.get(e["source"]))


def test_a_stopped_run_goes_on_without_losing_or_repeating_reports(spark, tmp_path, monkeypatch):
    root = str(tmp_path / "out")
    lines, files = lines_of(spark, TEXTS, copies=True), _manifest(spark, TEXTS)
    enter, entered = resumable._enter, []

    def stop_at_second_batch(done, at):
        if len(entered) == 1:
            raise KeyboardInterrupt
        entered.append(at)
        enter(done, at)

    monkeypatch.setattr(resumable, "_enter", stop_at_second_batch)
    with pytest.raises(KeyboardInterrupt):
        resumable.process_pending(spark, lines, files, root, batch_lines=8)
    finished = {r.source for r in resumable.read_ledger(spark, root).collect()}
    assert 0 < len(finished) < len(TEXTS)

    monkeypatch.setattr(resumable, "_enter", enter)
    done = resumable.process_pending(spark, lines, files, root, batch_lines=8).collect()
    assert sorted(r.source for r in done) == sorted(TEXTS)
    reported = {"/l/a.log": "a", "/l/b.log": "b", "/l/e.log": "e"}
    assert {r.source: r.report for r in done if r.report is not None} == reported
    assert _reports(spark, root) == _expected(TEXTS, reported)

    batches = os.listdir(f"{root}/reports")
    again = resumable.process_pending(spark, lines, files, root).collect()
    assert sorted(map(str, again)) == sorted(map(str, done)) and os.listdir(f"{root}/reports") == batches


def test_only_changed_files_are_processed_again(spark, tmp_path):
    root = str(tmp_path / "out")
    texts = {"/l/a.log": INTERLEAVED, "/l/b.log": TIES, "/l/.log": TIES}
    first = {r.source: r for r in resumable.process_pending(spark, lines_of(spark, texts), _manifest(spark, texts), root).collect()}
    assert first["/l/.log"].report == "" and os.path.isdir(first["/l/.log"].report_file)
    texts |= {"/l/b.log": TIES + "\ntail", "/l/a.txt": ""}
    second = {r.source: r for r in resumable.process_pending(spark, lines_of(spark, texts), _manifest(spark, texts), root).collect()}
    assert second["/l/.log"] == first["/l/.log"]
    # Another file now has the same report name.
    assert first["/l/a.log"].report == "a" and second["/l/a.log"].report is None
    assert second["/l/b.log"].line_count == 5 and second["/l/b.log"].batch != first["/l/b.log"].batch


def test_text_files_become_one_csv_file_each(spark, tmp_path):
    # Made-up logs: a byte-order mark, Windows line ends, an empty file, a name with signs, one shared name.
    odd = "﻿" + INTERLEAVED.replace("\n", "\r\n") + "\r\n\r\n"
    texts = {"one": ("we ird+%41=ü.log", odd), "two": ("b.log", TIES), "three": ("b.txt", TIES), "four": ("d.log", ""), "five": ("e.log", "no entry\n")}
    for source, (name, text) in texts.items():
        (tmp_path / "in" / source).mkdir(parents=True)
        (tmp_path / "in" / source / name).write_bytes(text.encode())
    manifest = spark.createDataFrame([(s, n, f"{tmp_path}/in/{s}/{n}") for s, (n, _) in texts.items()], "source string, file_name string, path string")
    before = sorted(map(str, (tmp_path / "in").rglob("*")))
    got = {r.source: r for r in resumable.process_text_logs(spark, manifest, f"{tmp_path}/in", f"{tmp_path}/out").collect()}
    assert sorted(map(str, (tmp_path / "in").rglob("*"))) == before
    assert {s: (r.line_count, r.status, r.report) for s, r in got.items()} == {
        "one": (10, "ok", "we ird+%41=ü"), "two": (4, "ok", None), "three": (4, "ok", None), "four": (0, "no_entries", None), "five": (1, "no_entries", None)
    }
    assert {s for s, r in got.items() if r.report_file} == {"one"}
    with open(got["one"].report_file, encoding="utf-8", newline="") as file:
        header, *rows = csv.reader(file)
    assert header == REPORT_COLUMNS
    lines = [("one", n, line) for n, line in enumerate((INTERLEAVED + "\n").split("\n"), 1)]
    names = ["line_number", "time_diff_ms", "ts_text", "thread", "account_id", "log_level", "class_name", "class_line", "message"]
    expected = [["" if e[name] is None else str(e[name]) for name in names] for e in bf.timed(bf.entries(lines))]
    assert rows == expected


def test_no_files(spark, tmp_path):
    assert resumable.process_pending(spark, lines_of(spark, TEXTS), _manifest(spark, {"/l/x.log": ""}).limit(0), str(tmp_path / "out")).count() == 0
