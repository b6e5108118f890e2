"""Joins with sides whose size is checked first."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Sides of up to this many narrow rows are sent to every executor; larger ones are shuffled.
SENT_ROWS = 200_000
#: A key with more rows than this is too large to be joined in one task.
HEAVY_ROWS = 100_000


def sent_if_small(side: DataFrame, rows: int = SENT_ROWS) -> DataFrame:
    """The side marked for broadcasting if it has at most ``rows`` rows, else as it is."""
    return F.broadcast(side) if side.limit(rows + 1).count() <= rows else side


def joined_by_weight(rows: DataFrame, side: DataFrame, key: str, weight: str, heavy: int = HEAVY_ROWS) -> DataFrame:
    """``rows`` joined with ``side``, which has one row per ``key`` and counts in ``weight`` the rows that bear it.

    The side's rows for heavy keys are sent to every task, so that such a key's rows stay where they
    are.  There is at most one heavy key for every ``heavy`` rows.  Both inputs should be stored tables.
    """
    many, few = side.where(F.col(weight) > heavy), side.where(F.col(weight) <= heavy)
    others = rows.join(F.broadcast(many.select(key)), key, "left_anti")
    return others.join(few, key).unionByName(rows.join(F.broadcast(many), key))
