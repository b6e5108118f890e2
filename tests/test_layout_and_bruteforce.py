"""Results that must not depend on layout, and jobs checked against plain Python versions."""

from __future__ import annotations

import math
from collections import defaultdict

import bruteforce as bf
from log_tables import lines_of
from logs import INTERLEAVED, MALFORMED_INSIDE, OUT_OF_ORDER, TIES
from pyspark.sql import functions as F

from logtiming.operators import graph, ordered
from logtiming.operators.entries import ParsedLogs
from logtiming.plans import logs


def _rows(spark, tables):
    return [(r.source, r.line_number, r.line) for r in logs.raw_lines(spark, tables).collect()]


def _timed_key(df):
    return sorted(
        (r.source, r.line_number, r.copy if "copy" in r else 0, r.message, r.time_diff_ms, r.thread)
        for r in df.select(*[c for c in ["source", "line_number", "copy", "message", "time_diff_ms", "thread"] if c in df.columns]).collect()
    )


def test_tiny_buckets_give_the_same_entries(spark, small_tables):
    lines = logs.raw_lines(spark, small_tables)
    default = _timed_key(ParsedLogs(lines).timed())
    tiny = _timed_key(ParsedLogs(lines, bucket_lines=2, time_bucket_ms=1).timed())
    assert default == tiny


def test_tiny_buckets_on_small_logs(spark):
    texts = {"/a.log": INTERLEAVED, "/b.log": MALFORMED_INSIDE, "/c.log": OUT_OF_ORDER, "/d.log": TIES}
    lines = lines_of(spark, texts, copies=True)
    for compat in (False, True):
        expected = bf.timed(bf.entries([(s, n, t) for s, n, t, *_ in lines.collect()], compat), compat)
        want = sorted(
            (e["source"], e["line_number"], e.get("copy", 0) if compat else 0, e["message"], e["time_diff_ms"], e["thread"])
            for e in expected
        )
        for bucket_lines in (1, 2, 3, 100_000):
            got = _timed_key(ParsedLogs(lines, bucket_lines=bucket_lines, time_bucket_ms=1, compat=compat).timed())
            got = [(s, n, c, m, None if d is None else int(d), t) for s, n, c, m, d, t in got]
            assert got == want, (compat, bucket_lines)


def test_entries_match_sequential_parse(spark, small_tables):
    rows = _rows(spark, small_tables)
    for compat in (False, True):
        expected = bf.timed(bf.entries(rows, compat), compat)
        got = ParsedLogs(logs.raw_lines(spark, small_tables), compat=compat).timed().collect()
        key = (lambda e: (e["source"], e["line_number"], e.get("copy", 0))) if compat else (lambda e: (e["source"], e["line_number"]))
        want = {key(e): (e["message"], e["time_diff_ms"]) for e in expected}
        have = {key(r.asDict()): (r.message, None if r.time_diff_ms is None else int(r.time_diff_ms)) for r in got}
        assert have == want


def test_small_input_splits_do_not_change_entries(spark, small_tables):
    default = _timed_key(ParsedLogs(logs.raw_lines(spark, small_tables)).timed())
    spark.conf.set("spark.sql.files.maxPartitionBytes", "4096")
    try:
        split = _timed_key(ParsedLogs(logs.raw_lines(spark, small_tables)).timed())
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    assert default == split


def test_account_components_match_union_find(spark, small_tables):
    entries = logs.entries(spark, small_tables)
    pairs = [(r.account_id, r.ip) for r in entries.select("account_id", "ip").collect()]
    parent = {}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for account, ip in pairs:
        if account in ("", "-"):
            continue
        parent.setdefault(("a", account), ("a", account))
        if ip != "":
            parent.setdefault(("i", ip), ("i", ip))
            ra, rb = find(("a", account)), find(("i", ip))
            if ra != rb:
                parent[ra] = rb
    members = defaultdict(list)
    for node in parent:
        members[find(node)].append(node)
    expected = {}
    for nodes in members.values():
        accounts = sorted(v for k, v in nodes if k == "a")
        ips = sum(1 for k, _ in nodes if k == "i")
        for a in accounts:
            expected[a] = (accounts[0], len(accounts), ips)
    got = {r.account_id: (r.component, r.accounts, r.ips) for r in graph.account_ip_components(entries).collect()}
    assert got == expected


def test_ordered_helpers_with_a_hot_key(spark):
    rows = [("hot", i, i // 3) for i in range(200)] + [("cold", i, i * 7 % 5) for i in range(20)]
    df = spark.createDataFrame(rows, "k string, pos bigint, v bigint").withColumn("b", (F.col("pos") / 17).cast("bigint"))
    prev = ordered.previous_in_order(df, ["k"], "b", ["pos"], F.col("v"))
    got = {(r.k, r.pos): r.prev for r in prev.collect()}
    for key in ("hot", "cold"):
        seq = sorted((p, v) for k, p, v in rows if k == key)
        for (p, _), before in zip(seq, [None] + [v for _, v in seq[:-1]]):
            assert got[(key, p)] == before
    counted = ordered.count_before(df, ["k"], "b", ["pos"], F.col("v") == 0)
    got = {(r.k, r.pos): r.before for r in counted.collect()}
    for key in ("hot", "cold"):
        seq = sorted((p, v) for k, p, v in rows if k == key)
        seen = 0
        for p, v in seq:
            assert got[(key, p)] == seen
            seen += v == 0


def test_as_of_lookup(spark):
    from datetime import datetime, timedelta

    t0 = datetime(2025, 3, 1)
    events = [("r", t0 + timedelta(hours=h), i, f"s{i}") for i, h in enumerate([0, 0, 5, 30, 30])]
    probes = [(100 + i, "r", t0 + timedelta(hours=h)) for i, h in enumerate([-1, 0, 4, 5, 29, 31, 100])]
    ev = spark.createDataFrame(events, "key string, t timestamp, id bigint, payload string")
    pr = spark.createDataFrame(probes, "pid bigint, key string, t timestamp")
    got = {r.pid: r.match for r in ordered.latest_at_or_before(ev, pr, "key", "t", "pid", "id", F.col("payload"), 3_600_000).collect()}
    assert got == {100: None, 101: "s1", 102: "s1", 103: "s2", 104: "s2", 105: "s4", 106: "s4"}
