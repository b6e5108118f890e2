"""Column helpers for whole texts: binding a value once, and hashes of consecutive words."""

from __future__ import annotations

from collections.abc import Callable
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column
from pyspark.sql import functions as F


def bound(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with the value computed once, however often the body names it.

    An expression named inside a lambda is otherwise computed again for every element.
    """
    return F.element_at(F.transform(F.array(value), body), 1)


def lowered_ascii(text: Column) -> Column:
    """A-Z in lower case, all other characters as they are."""
    return F.translate(text, ascii_uppercase, ascii_lowercase)


def run_hashes(hashes: Column, size: int) -> Column:
    """A hash of each ``size`` consecutive entries; of all entries where there are fewer."""
    runs = F.transform(hashes, lambda first, at: F.xxhash64(first, *[F.get(hashes, at + k) for k in range(1, size)]))
    return F.slice(runs, F.lit(1), F.greatest(F.size(hashes) - (size - 1), F.lit(1)))
