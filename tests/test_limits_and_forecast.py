"""Limits are compared to the microsecond, and planted stalls are forecast."""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import functions as F

from logtiming.operators import activity, ordered, requests

START = datetime(2024, 3, 1)
HALF = timedelta(microseconds=500)


def test_lag_half_a_millisecond_either_side(spark):
    hour = timedelta(hours=1)
    rows = [("a", n, "t", START, START + lag) for n, lag in enumerate([hour - HALF, hour, hour + HALF])]
    entries = spark.createDataFrame(rows, "source string, line_number bigint, thread string, ts timestamp, read_at timestamp")
    assert [r.line_number for r in activity.late_shipped_entries(entries).collect()] == [2]


def test_repeat_half_a_millisecond_either_side(spark):
    ten = timedelta(seconds=10)
    rows = [(1, "in", START), (2, "in", START + ten - HALF), (3, "at", START), (4, "at", START + ten)]
    rows += [(5, "out", START), (6, "out", START + ten + HALF)]
    asked = spark.createDataFrame(rows, "request_id bigint, file_name string, requested_at timestamp")
    repeated = requests.duplicate_submissions(asked.withColumn("action", F.lit("process")))
    assert sorted(r.request_id for r in repeated.collect()) == [2, 4]


def test_neighbours_across_spans(spark):
    at = [0, 1, 9, 10, 35, 36, 90]
    buckets = spark.createDataFrame([("k", b, b * 2) for b in at] + [("other", 5, 10)], "k string, b bigint, v bigint")
    after = ordered.from_neighbour(buckets, ["k"], "b", "v", F.lead, "n", span=10).where("k = 'k'")
    before = ordered.from_neighbour(buckets, ["k"], "b", "v", F.lag, "n", span=10).where("k = 'k'")
    assert {r.b: r.n for r in after.collect()} == dict(zip(at, [2 * b for b in at[1:]] + [None], strict=True))
    assert {r.b: r.n for r in before.collect()} == dict(zip(at, [None] + [2 * b for b in at[:-1]], strict=True))
