"""Bounded samples of labelled documents, to fit small models on."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def labelled_sample(docs: DataFrame, labels: DataFrame | None, label: str, rows: int) -> list[tuple[str, object]]:
    """About ``rows`` (text, label) pairs for each label, never over twice as many in all.

    ``labels`` holds the labels by doc_id; without it they are a column of ``docs``.  Documents are
    picked by a hash of their id, so the same tables give the same sample however they are split.
    """
    known = (docs if labels is None else labels).where(F.col(label).isNotNull())
    counts = {row[label]: row["count"] for row in known.groupBy(label).count().collect()}
    if not counts:
        return []
    place = F.pmod(F.xxhash64("doc_id"), F.lit(1 << 30))
    shares = F.create_map(*[F.lit(x) for kind, count in counts.items() for x in (kind, int((1 << 30) * min(1.0, rows / count)))])
    picked = known.where(place < F.element_at(shares, F.col(label)))
    most = 2 * rows * len(counts)
    if labels is not None:
        picked = docs.select("doc_id", "text").join(F.broadcast(picked.select("doc_id", label).distinct().limit(most)), "doc_id")
    return sorted((row[0], row[1]) for row in picked.where("text is not null").select("text", label).limit(most).collect())


def in_fold(doc_id: str, folds: int, fold: int) -> Column:
    """Whether crc32 of the id's text leaves ``fold``; a null id is in none."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string")) % folds == fold, F.lit(False))
