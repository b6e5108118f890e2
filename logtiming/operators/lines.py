"""Line-level views: kinds, header fields, rejected lines and the text before the first entry."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logtiming.functions.fields import (
    ENTRY_FIELDS,
    HEADER,
    MALFORMED,
    header_field_columns,
    header_fields,
    line_kind,
    remove_quotes,
)

# A header as it is meant to be written, up to its message: date, time, zone, thread, address, account,
# level, class and line.  Brackets delimit the fields, whatever their width.
WELL_FORMED_HEAD = (
    r"^\[([^ \[\]]+) ([^ \[\]]+) ([^ \[\]]+)\] \[([^\[\]]*)\] \[([^\[\]]*)\] \[([^\[\]]*)\] ([^ :]+) +([^ :]+):([^ ]+) - "
)
BYTE_ORDER_MARK = "\ufeff"


def distinct_lines(lines: DataFrame) -> DataFrame:
    """``source, line_number, line`` with every physical line once."""
    return lines.select("source", "line_number", "line").dropDuplicates(["source", "line_number"])


def classify_lines(lines: DataFrame) -> DataFrame:
    """``source, line_number, kind``: ``header``, ``malformed`` or ``continuation`` per physical line.

    A header starts with ``[`` and survives every positional cut of the header format; any
    other ``[`` line is malformed, and everything else (blank, indented, a byte-order mark
    first) continues the entry above it.  Dates are not checked here.
    """
    return distinct_lines(lines).select("source", "line_number", line_kind(F.col("line")).alias("kind"))


def extract_fields(lines: DataFrame) -> DataFrame:
    """``source, line_number`` and the nine header fields, for every header line."""
    return (
        distinct_lines(lines)
        .where(line_kind(F.col("line")) == HEADER)
        .select("source", "line_number", *header_field_columns(F.col("line")))
    )


def malformed_lines(located: DataFrame) -> DataFrame:
    """``source, line_number, line, entry_line``: ``[`` lines that do not parse.

    ``entry_line`` is the header of the entry the line interrupts (null before the first
    header).  ``located`` comes from :func:`logtiming.operators.entries.locate_lines`.
    """
    return located.where(F.col("kind") == MALFORMED).select(
        "source", "line_number", "line", F.col("owner.entry_line").alias("entry_line")
    )


def preamble_lines(located: DataFrame) -> DataFrame:
    """``source, line_number, line, kind``: lines before a file's first header, which join no entry."""
    return located.where(F.col("owner").isNull()).select("source", "line_number", "line", "kind")


def misread_lines(lines: DataFrame) -> DataFrame:
    """Well-formed headers that the positional cut garbles or takes for something else, with their true fields.

    Spaces in a thread name, a level that is not padded to five characters and a byte-order mark all shift or
    hide fields.  ``kind`` is what the line was taken for.
    """
    text = F.when(F.col("line").startswith(BYTE_ORDER_MARK), F.substring("line", 2, 1 << 30)).otherwise(F.col("line"))
    # The message may be very long; the fields are cut from what stands before it.
    headed = (
        lines.select("source", "line_number", "line", text.alias("text"))
        .where(F.col("text").startswith("["))
        .withColumn("head", F.regexp_extract("text", WELL_FORMED_HEAD, 0))
        .where("head != ''")
    )
    part = [F.regexp_extract("head", WELL_FORMED_HEAD, group) for group in range(1, 10)]
    true = {
        "ts_text": F.concat(part[0], F.lit(" "), part[1]),
        "message": remove_quotes(F.substring(F.col("text"), F.length("head") + 1, F.length("text"))),
        **dict(zip(["zone", "thread", "ip", "account_id", "log_level", "class_name", "class_line"], part[2:], strict=True)),
    }
    read = header_fields(F.col("line"))
    differs = reduce(lambda a, b: a | b, [~read[name].eqNullSafe(true[name]) for name in ENTRY_FIELDS])
    kind = line_kind(F.col("line"))
    return (
        headed.where((kind != HEADER) | differs)
        .select("source", "line_number", kind.alias("kind"), *[true[name].alias(name) for name in ENTRY_FIELDS])
        .dropDuplicates(["source", "line_number"])
    )
