"""Per-entry timing reports as CSV: one folder per report name under an output root.

The writer partitions by report, so writing a set of reports replaces only their folders
(dynamic partition overwrite) and leaves every other report under the root alone.  Rows of
one report are spread over several files of at most ``rows_per_file`` consecutive line
numbers, so a very large log is written by many tasks instead of one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from logtiming.functions.fields import trim_control
from pyspark.sql.types import DoubleType, LongType, StringType, StructField, StructType

# Column names and order of a report file.
REPORT_COLUMNS = [
    "lineNumber",
    "time_diff_ms",
    "timestamp_initial",
    "thread",
    "accountId",
    "logLevel",
    "className",
    "classLineNumber",
    "message",
]

REPORT_SCHEMA = StructType(
    [
        StructField("lineNumber", LongType()),
        StructField("time_diff_ms", LongType()),
        *[StructField(name, StringType()) for name in REPORT_COLUMNS[2:]],
        StructField("report", StringType()),
    ]
)

# Exact round trip: every field quoted, quotes doubled, white space kept.
CSV_OPTIONS = {
    "header": "true",
    "quoteAll": "true",
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "multiLine": "true",
}
# Legacy report files: backslash escapes and trimmed values.
COMPAT_CSV_OPTIONS = {"header": "true", "quoteAll": "true", "multiLine": "true"}

#: Fields may hold line feeds, so a file cannot be split: one task reads it whole.
DEFAULT_ROWS_PER_FILE = 200_000


def report_rows(timed: DataFrame, reports: DataFrame, extra: list[str] | None = None) -> DataFrame:
    """``report`` plus the nine report columns for every entry of a file with a report name.

    ``reports`` has one row per source (``source, report``); it is small next to the entries.
    """
    return timed.join(reports.where(F.col("report").isNotNull()), "source").select(
        *(extra or []),
        "report",
        F.col("line_number").alias("lineNumber"),
        "time_diff_ms",
        F.col("ts_text").alias("timestamp_initial"),
        "thread",
        F.col("account_id").alias("accountId"),
        F.col("log_level").alias("logLevel"),
        F.col("class_name").alias("className"),
        F.col("class_line").alias("classLineNumber"),
        "message",
    )


def write_reports(rows: DataFrame, root: str, rows_per_file: int | None = DEFAULT_ROWS_PER_FILE) -> None:
    """Write report rows as CSV under ``root``, replacing only the reports present in ``rows``.

    Without ``rows_per_file`` each report is exactly one file, sorted and written by one task.
    """
    chunk = F.floor(F.col("lineNumber") / F.lit(rows_per_file)) if rows_per_file else F.lit(0)
    (
        rows.repartition("report", chunk)
        .sortWithinPartitions("report", "lineNumber")
        .write.partitionBy("report")
        .options(**CSV_OPTIONS)
        .option("partitionOverwriteMode", "dynamic")
        .option("maxRecordsPerFile", 0)
        .mode("overwrite")
        .csv(root)
    )


def report_paths(spark: SparkSession, root: str, single_file: bool) -> DataFrame:
    """``report, report_file``: each report under ``root`` with the path of its one file, or of its folder.

    Only the listing is read.  Folder names escape some characters, and one name stands for an empty one.
    """
    listed = spark.read.format("binaryFile").option("recursiveFileLookup", "true").option("pathGlobFilter", "*.csv").load(root)
    place = F.regexp_extract("path", r"/(report=([^/]*))(/[^/]*)$", 1)
    escaped = F.substring(place, len("report=") + 1, 1 << 20)
    name = F.when(escaped == "__HIVE_DEFAULT_PARTITION__", "").otherwise(F.url_decode(F.regexp_replace(escaped, r"\+", "%2B")))
    path = F.concat(F.lit(f"{root}/"), place, F.regexp_extract("path", "(/[^/]*)$", 1) if single_file else F.lit(""))
    return listed.select(name.alias("report"), path.alias("report_file")).distinct()


def write_reports_single_file(rows: DataFrame, root: str) -> None:
    """Write each report as one legacy CSV file (trimmed values, backslash escapes).

    One file per report means one task per report; use :func:`write_reports` for large logs.
    """
    (
        rows.repartition("report")
        .sortWithinPartitions("report", "lineNumber", "copy")
        .drop("copy")
        .write.partitionBy("report")
        .options(**COMPAT_CSV_OPTIONS)
        .option("partitionOverwriteMode", "dynamic")
        .mode("overwrite")
        .csv(root)
    )


def as_compat_reader_sees(rows: DataFrame) -> DataFrame:
    """Report rows as a reader sees legacy report files: strings trimmed, empty strings null."""
    out = []
    for name in ["report", "lineNumber", "copy", *REPORT_COLUMNS[1:]]:
        col = F.col(name)
        if name in REPORT_COLUMNS[2:]:
            trimmed = trim_control(col)
            col = F.when(trimmed != "", trimmed)
        out.append(col.alias(name))
    return rows.select(*out)


def read_report(spark: SparkSession, root: str, compat: bool = False) -> DataFrame:
    """Every report under ``root`` as a typed table with its ``report`` name.

    Empty strings read back as null.  A root with no report folders gives no rows.
    """
    schema = REPORT_SCHEMA
    options = CSV_OPTIONS
    if compat:
        fields = [StructField(f.name, DoubleType()) if f.name == "time_diff_ms" else f for f in REPORT_SCHEMA.fields]
        schema = StructType(fields)
        options = COMPAT_CSV_OPTIONS
    df = spark.read.schema(schema).options(**options).csv(root)
    return df.select("report", *REPORT_COLUMNS)


def read_reports_named(spark: SparkSession, root: str, names: DataFrame) -> DataFrame:
    """The rows of the reports listed in ``names`` (a ``report`` column); unknown names give no rows."""
    return read_report(spark, root).join(names.select("report").distinct(), "report", "left_semi")
