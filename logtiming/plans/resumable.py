"""Process uploaded logs so that a run that was stopped can go on, and a repeated one does nothing twice.

Everything a run writes lies under one output root that later runs use again:

- ``ledger``: a row per finished file with its summary, where its report lies, and the *state* of the
  input that it was computed from;
- ``reports`` and ``rejects``: a folder per batch, never changed once written.

A run works out each file's state and leaves out those that the ledger has with that state.  The rest
is processed in batches of about ``batch_lines`` lines.  A batch writes its reports and rejects first
and its ledger rows last, so the ledger never names a report that is not whole, and what a stopped
batch left behind is named by no row.  Nothing is deleted: a changed file gets a new report, and its
old one stays where it was.
"""

from __future__ import annotations

import math
import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from logtiming.operators import lines as line_ops
from logtiming.operators import summary as summary_ops
from logtiming.operators.entries import ParsedLogs
from logtiming.plans import logs
from logtiming.plans.process import summary_against
from logtiming.session import standing_folder
from logtiming.sources import reports
from logtiming.sources.text import numbered_lines, without_scheme

LEDGER = (
    "source string, line_count bigint, top_thread string, top_thread_ms bigint, top_message string, top_message_count bigint, "
    "stall_line bigint, stall_ms bigint, status string, report string, report_file string, state string, batch string"
)
#: A stopped run loses at most the work on this many lines.
BATCH_LINES = 2_000_000_000


def file_states(lines: DataFrame, files: DataFrame) -> DataFrame:
    """``source, lines, state`` per file; the state changes with the file's lines, name, or right to its report name.

    Re-sent copies of a line and the order of rows make no difference.
    """
    hashed = lines.select("source", "line_number", F.xxhash64("line_number", "line").alias("hash"))
    contents = hashed.dropDuplicates(["source", "line_number"]).groupBy("source").agg(
        F.count("*").alias("lines"), F.sum(F.col("hash").cast("decimal(38,0)")).cast("string").alias("content")
    )
    named = summary_ops.report_names(files).withColumn("name", F.coalesce(F.concat(F.lit("="), "report"), F.lit("")))
    known = files.select("source").join(contents, "source", "left").join(named, "source", "left")
    state = F.sha2(F.concat_ws("/", F.coalesce("lines", F.lit(0)), F.coalesce("content", F.lit("0")), "name"), 256)
    return known.select("source", F.coalesce("lines", F.lit(0)).alias("lines"), state.alias("state"))


def read_ledger(spark: SparkSession, root: str) -> DataFrame:
    """The finished files under ``root``; no rows before a first batch is done."""
    try:
        return spark.read.schema(LEDGER).parquet(f"{root}/ledger")
    except AnalysisException as error:
        if error.getCondition() == "PATH_NOT_FOUND":
            return spark.createDataFrame([], LEDGER)
        raise


def process_pending(
    spark: SparkSession,
    lines: DataFrame,
    files: DataFrame,
    root: str,
    single_file: bool = False,
    batch_lines: int = BATCH_LINES,
) -> DataFrame:
    """Process the files that ``root`` does not hold yet, and return the ledger rows of all ``files``.

    ``lines`` may contain re-sent copies.  With ``single_file`` each report is one CSV file and
    ``report_file`` its path; one task writes it, in line order.  Otherwise large reports are written by
    many tasks and ``report_file`` is the folder of their files.  One run at a time may use a root.
    """
    files = files.select("source", "file_name")
    run = f"{root}/runs/{uuid.uuid4().hex}"
    file_states(lines, files).write.parquet(run)
    states = spark.read.schema("source string, lines bigint, state string").parquet(run)
    pending = states.join(read_ledger(spark, root).select("source", "state"), ["source", "state"], "left_anti")
    left = pending.agg(F.count("*").alias("files"), F.sum("lines").alias("lines")).first()
    batches = max(1, math.ceil(left["lines"] / batch_lines)) if left["files"] else 0
    for at in range(batches):
        batch = pending.where(F.pmod(F.xxhash64("source"), F.lit(batches)) == at)
        _finish(spark, lines.join(batch.select("source"), "source", "left_semi"), batch, files, root, single_file)
    return read_ledger(spark, root).join(states.select("source", "state"), ["source", "state"], "left_semi")


def _finish(spark: SparkSession, lines: DataFrame, batch: DataFrame, files: DataFrame, root: str, single_file: bool) -> None:
    """Write the reports and rejects of a batch of files, then enter them in the ledger."""
    name = uuid.uuid4().hex
    folder = f"{root}/reports/batch={name}"
    parsed = ParsedLogs(lines)
    try:
        summary, timed = summary_against(parsed, files.join(batch, "source", "left_semi"), files)
        rows = reports.report_rows(timed, summary_ops.report_names(files))
        reports.write_reports(rows, folder, rows_per_file=None if single_file else reports.DEFAULT_ROWS_PER_FILE)
        line_ops.malformed_lines(parsed.located).write.parquet(f"{root}/rejects/batch={name}")
        written = reports.report_paths(spark, folder, single_file)
        done = summary.join(written, "report", "left").join(batch.select("source", "state"), "source")
        _enter(done.withColumn("batch", F.lit(name)), root)
    finally:
        parsed.release()


def _enter(done: DataFrame, root: str) -> None:
    done.select(*summary_ops.SUMMARY_COLUMNS, "report_file", "state", "batch").write.mode("append").parquet(f"{root}/ledger")


def finished_reports(spark: SparkSession, root: str) -> DataFrame:
    """``source`` and the rows of every report that the ledger names, those of earlier states of a file included."""
    schema = StructType([*reports.REPORT_SCHEMA.fields, StructField("batch", StringType())])
    rows = spark.read.schema(schema).options(**reports.CSV_OPTIONS).csv(f"{root}/reports").withColumn("report", F.coalesce("report", F.lit("")))
    return rows.join(read_ledger(spark, root).select("source", "state", "batch", "report"), ["batch", "report"])


def process_log_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whole process job over every uploaded file: summary rows, reports and rejects.

    Runs over the same tables share an output root, so a stopped run goes on where it was.
    """
    root = standing_folder(spark, "process", tables_dir)
    done = process_pending(spark, logs.raw_lines(spark, tables_dir), logs.log_files(spark, tables_dir), root)
    return done.select(summary_ops.SUMMARY_COLUMNS)


def process_text_logs(spark: SparkSession, files: DataFrame, paths: list[str] | str, root: str) -> DataFrame:
    """From text files to one summary row per file and the path of its CSV report.

    ``files`` names each file's ``source``, ``file_name`` and ``path``; ``paths`` are the files, or folders that
    hold them.  Files without lines have a row too.  Files that share a report name get no report.
    """
    with numbered_lines(spark, paths) as found:
        located = files.select("source", without_scheme(F.col("path")).alias("path"))
        lines = found.select(without_scheme(F.col("source")).alias("path"), "line_number", "line").join(located, "path").drop("path")
        return process_pending(spark, lines, files, root, single_file=True).select(*summary_ops.SUMMARY_COLUMNS, "report_file")
