"""Lines as a log shipper delivers them: a table of (source, line_number, line, host, read_at).

A shipper re-sends whole batches after a timeout, so a physical line may arrive more than
once; copies agree in every column.  Deduplication is one hash aggregation on
``(source, line_number)`` with a map-side partial step, so even a file that holds a large
share of all rows spreads over every task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from logtiming.functions.times import utc_instant
from logtiming.session import read_table

LINE_COLUMNS = ["source", "line_number", "line", "host", "read_at"]


def shipped_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ``log_lines`` table of a folder, with ``read_at`` as a UTC instant."""
    raw = read_table(spark, tables_dir, "log_lines")
    return raw.withColumn("read_at", utc_instant(raw["read_at"], raw.schema["read_at"].dataType))


def dedupe_shipped_lines(shipped: DataFrame) -> DataFrame:
    """One row per physical line ``(source, line_number)``; every line kind and its text are kept."""
    return shipped.dropDuplicates(["source", "line_number"]).select(*LINE_COLUMNS)


def write_lines_table(lines: DataFrame, path: str) -> DataFrame:
    """Write a deduplicated lines table as Parquet and return it read back."""
    lines.write.mode("errorifexists").parquet(path)
    return lines.sparkSession.read.parquet(path)
