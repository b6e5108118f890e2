"""Where jobs keep the tables they write, and how they read the input tables.

Written tables live under the cluster's shared checkpoint folder (``spark.checkpoint.dir``),
so they survive the loss of any executor.  Most runs write into a folder of their own; jobs that
can be resumed share one for each input.  Nothing is deleted that the same run did not create.
"""

from __future__ import annotations

import hashlib
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructField, StructType, TimestampNTZType, TimestampType


def shared_root(spark: SparkSession) -> str:
    """The shared checkpoint folder of the session.

    On a cluster this must be set (``spark.checkpoint.dir`` or ``SparkContext.setCheckpointDir``).
    Only a local session without one gets a fresh folder of its own.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a folder shared by all executors")
        root = tempfile.mkdtemp(prefix="logtiming-")
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def run_folder(spark: SparkSession, name: str) -> str:
    """A path no earlier run has used, under the shared root, for one run's output."""
    return f"{shared_root(spark)}/logtiming/{name}-{uuid.uuid4().hex[:12]}"


def standing_folder(spark: SparkSession, name: str, input_path: str) -> str:
    """The path under the shared root where all runs over ``input_path`` keep their output."""
    return f"{shared_root(spark)}/logtiming/{name}-{hashlib.sha256(input_path.rstrip('/').encode()).hexdigest()[:12]}"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """One input table, stored as ``<tables_dir>/<name>.parquet``."""
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def read_instants(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """:func:`read_table` with stored wall-clock times read as the UTC instants that they are.

    The reader takes them as they lie in the file, whereas an expression would rebuild each from its parts.
    """
    fields = [
        StructField(f.name, TimestampType() if isinstance(f.dataType, TimestampNTZType) else f.dataType)
        for f in read_table(spark, tables_dir, name).schema.fields
    ]
    reader = spark.read.schema(StructType(fields)).option("datetimeRebaseMode", "CORRECTED")
    return reader.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")
