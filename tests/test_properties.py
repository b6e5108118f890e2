"""Laws that hold for any log: checked on random logs against the sequential parser."""

from __future__ import annotations

import bruteforce as bf
from log_tables import lines_of
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from logtiming.operators import metrics
from logtiming.operators.entries import ParsedLogs


@st.composite
def log_texts(draw):
    """A random log made up for the test: headers of a few threads, continuations, malformed and blank lines."""
    kinds = draw(st.lists(st.sampled_from(["header", "header", "header", "cont", "blank", "bad", "tab"]), min_size=1, max_size=30))
    lines = []
    for kind in kinds:
        if kind == "header":
            thread = draw(st.sampled_from(["main", "w-1", "w 2", "Main"]))
            second = draw(st.integers(0, 59))
            milli = draw(st.integers(0, 999))
            day = draw(st.sampled_from(["04-01-25", "04-02-25", "13-45-25"]))
            text = draw(st.sampled_from(["ok", 'say "hi"', "", "a - b"]))
            lines.append(f"[{day} 10:00:{second:02d}:{milli:03d} UTC] [{thread}] [ip] [a] INFO  c.A:{second} - {text}")
        elif kind == "cont":
            lines.append(draw(st.sampled_from(["  at x", "java.lang.X: \"y\"", "caused by"])))
        elif kind == "blank":
            lines.append("")
        elif kind == "tab":
            lines.append("\tat c.A.run(A.java:1)")
        else:
            lines.append(draw(st.sampled_from(["[", "[GC pause", "[04-01-25 10:00:00:000 UTC] [t]"])))
    return "\n".join(lines)


@settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(texts=st.lists(log_texts(), min_size=1, max_size=3), bucket_lines=st.sampled_from([1, 2, 5, 100_000]))
def test_random_logs_obey_the_laws(spark, texts, bucket_lines):
    files = {f"/r/{i}.log": text for i, text in enumerate(texts)}
    lines = lines_of(spark, files, copies=True)
    parsed = ParsedLogs(lines, bucket_lines=bucket_lines, time_bucket_ms=1)
    timed = parsed.timed()
    rows = timed.collect()
    expected = bf.timed(bf.entries([(s, n, t) for s, n, t, *_ in lines.collect()]))
    assert sorted((r.source, r.line_number, r.message, r.time_diff_ms) for r in rows) == sorted(
        (e["source"], e["line_number"], e["message"], e["time_diff_ms"]) for e in expected
    )
    assert all(r.time_diff_ms is None or r.time_diff_ms >= 0 for r in rows)
    for total in metrics.thread_totals(parsed.entries).collect():
        gaps = [r.time_diff_ms for r in rows if (r.source, r.thread) == (total.source, total.thread) and r.time_diff_ms is not None]
        assert total.total_time_diff_ms == (sum(gaps) if gaps else None)
    kinds = parsed.located.groupBy("source").agg(F.count(F.lit(1)).alias("n")).collect()
    for k in kinds:
        assert k.n == len(files[k.source].split("\n"))
    counts = metrics.message_counts(parsed.entries).groupBy("source").agg(F.sum("count").alias("n")).collect()
    for c in counts:
        assert c.n == sum(1 for r in rows if r.source == c.source)
    parsed.release()
