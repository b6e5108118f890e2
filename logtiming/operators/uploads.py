"""Work that uploads and reports need or do not need: stale reports and repeated content."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def report_staleness(lines: DataFrame, writes: DataFrame) -> DataFrame:
    """Reports whose log received lines after their latest version was written."""
    version = F.max(F.struct("written_at", "write_id", "source"))
    current = writes.groupBy("report").agg(version.alias("v")).select("report", "v.source", "v.written_at")
    received = lines.groupBy("source", "line_number").agg(F.max("read_at").alias("read_at"))
    return (
        received.join(current, "source")
        .where("read_at > written_at")
        .groupBy("report", "source", "written_at")
        .agg(F.count("*").alias("new_lines"), F.max("read_at").alias("last_read_at"))
    )


def reuploaded_files(uploads: DataFrame) -> DataFrame:
    """Uploads whose content was uploaded before, each with the first upload of that content.

    Checksums compare without regard to case; an upload without one repeats nothing.
    """
    known = uploads.where("checksum is not null").withColumn("content", F.lower("checksum"))
    first = F.min(F.struct("uploaded_at", "upload_id", "source", "file_name"))
    originals = known.groupBy("content").agg(first.alias("original"))
    return known.join(originals, "content").where("upload_id != original.upload_id").select(
        "upload_id",
        "source",
        F.col("original.upload_id").alias("original_id"),
        F.col("original.source").alias("original_source"),
        (~F.col("file_name").eqNullSafe(F.col("original.file_name"))).alias("renamed"),
    )
