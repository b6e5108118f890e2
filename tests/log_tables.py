"""Small log tables built from texts."""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession


def lines_of(spark: SparkSession, files: dict[str, str], copies: bool = False) -> DataFrame:
    """A shipped-lines table from file texts: one row per physical line, numbered from 1.

    With ``copies`` every third line is shipped twice, as a re-sending shipper would.
    """
    base = datetime(2025, 3, 20, 12, 0, 0)
    rows = []
    for source, text in files.items():
        if text == "":
            continue
        for number, line in enumerate(text.split("\n"), start=1):
            row = (source, number, line, "host-1", base + timedelta(milliseconds=number))
            rows.append(row)
            if copies and number % 3 == 0:
                rows.append(row)
    schema = "source string, line_number bigint, line string, host string, read_at timestamp"
    return spark.createDataFrame(rows, schema)


def files_of(spark: SparkSession, names: dict[str, str]) -> DataFrame:
    """An upload manifest: source to file name."""
    rows = [(source, name, 1, "host-1", datetime(2025, 3, 19)) for source, name in names.items()]
    return spark.createDataFrame(rows, "source string, file_name string, service_id bigint, host string, uploaded_at timestamp")
