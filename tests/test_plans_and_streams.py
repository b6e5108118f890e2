"""Plan shapes that matter at scale, and the streaming jobs on a small stream built here."""

from __future__ import annotations

import os
import re
import tempfile

import pytest
from log_tables import lines_of
from logs import INTERLEAVED, MALFORMED_INSIDE, OUT_OF_ORDER, TIES

from logtiming.operators import metrics
from logtiming.operators.entries import ParsedLogs
from logtiming.plans import analytics, logs, parsing, process


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize(
    "job",
    [
        analytics.thread_totals, analytics.zone_mix, analytics.top_stalls_k, analytics.thread_sessions,
        analytics.host_activity,
    ],
)
def test_header_jobs_neither_shuffle_nor_keep_text(spark, small_tables, capsys, job):
    spark.catalog.clearCache()
    job(spark, small_tables).explain("formatted")
    moved = re.findall(r"\) (?:Exchange|InMemoryRelation)\b[^\n]*\n(?:Input|Arguments)[^\n]*", capsys.readouterr().out)
    assert moved and not any(re.search(r"\b(line|message)#", node) for node in moved)


def test_core_plans_stay_parallel_and_in_the_jvm(spark, small_tables):
    for job in (parsing.thread_gaps, analytics.thread_totals, analytics.message_counts, process.summarize,
                analytics.top_stalls_k, analytics.thread_sessions, analytics.gap_percentiles):
        plan = _plan(job(spark, small_tables))
        assert "SinglePartition" not in plan, job.__name__
        assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan, job.__name__
        spark.catalog.clearCache()


def test_scan_reads_only_needed_columns(spark, small_tables):
    plan = _plan(parsing.thread_gaps(spark, small_tables))
    assert "host" not in plan.split("ReadSchema:")[1].split("\n")[0]


def test_thread_totals_need_no_window(spark, small_tables):
    plan = _plan(metrics.thread_totals(logs.entries(spark, small_tables)))
    assert "lead(" not in plan


def _stream_input(spark, texts, batches):
    """Write shipped lines as ``batches`` files in read_at order, copies in a later file."""
    lines = lines_of(spark, texts, copies=True).orderBy("read_at")
    rows = lines.collect()
    folder = tempfile.mkdtemp(prefix="stream-in-")
    size = max(1, len(rows) // batches + 1)
    for i in range(0, len(rows), size):
        chunk = rows[i : i + size] + rows[max(0, i - 2) : i]
        spark.createDataFrame(chunk, lines.schema).coalesce(1).write.mode("append").parquet(folder)
    return spark.readStream.schema(lines.schema).option("maxFilesPerTrigger", 1).parquet(folder)


TEXTS = {"/s/a.log": INTERLEAVED, "/s/b.log": MALFORMED_INSIDE, "/s/c.log": OUT_OF_ORDER, "/s/d.log": TIES}
UNTIL_DONE = {"availableNow": True}
