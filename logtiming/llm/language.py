"""Language identification: sparse multinomial logistic regression on TF-IDF character n-grams.

Texts are lower-cased, anything but letters counts as a space, and runs of one to three characters are
hashed into buckets.  A feature is a bucket's share of a text's n-grams times its inverse document
frequency, which covers all documents that may be learned from.  The weights come from a bounded
sample by follow-the-regularised-leader steps with L1 and L2 penalties; a temperature, fitted on a
fifth of the sample kept out, turns them into calibrated probabilities.

Defined results: a null text or one without a letter is ``und`` with score 0.0; without any labelled
document all are; equal texts have equal results; other columns are ignored or carried along.
"""

from __future__ import annotations

import math
import sys
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from logtiming.llm.samples import labelled_sample
from logtiming.llm.shingles import blocks

UNKNOWN = "und"
BUCKET_BITS = 16
#: Documents of each language that the weights are fitted on.
FITTED_DOCUMENTS = 1000
#: Feature values are shares of a text, so they are brought near one for the steps.
SCALE = 30.0
_FACTORS = np.array([0x9E3779B1, 0x85EBCA6B, 0xC2B2AE35], dtype=np.uint32)


def letter_table() -> np.ndarray:
    """For each code point, itself if it is a letter, else 0."""
    return np.array([c if chr(c).isalpha() else 0 for c in range(sys.maxunicode + 1)], dtype=np.uint32)


def ngram_buckets(texts: pa.Array, letters: np.ndarray) -> Iterator[list[tuple[np.ndarray, np.ndarray, np.ndarray]]]:
    """For each run of texts: per n-gram length, (buckets, where each text starts, its n-grams)."""
    gap, nothing = (pa.scalar(text, pa.large_string()) for text in ("   ", ""))
    padded = pc.binary_join_element_wise(pc.utf8_lower(texts.cast(pa.large_string()).fill_null("")), gap, nothing)
    offsets = np.concatenate(([0], np.cumsum(pc.binary_length(padded).to_numpy(zero_copy_only=False))))
    for first, last in blocks(offsets):
        part = padded.slice(first, last - first)
        ends = np.cumsum(pc.utf8_length(part).to_numpy(zero_copy_only=False))
        points = letters[np.frombuffer("".join(part.to_pylist()).encode("utf-32-le", "surrogatepass"), dtype=np.uint32)]
        starts = np.concatenate(([0], ends[:-1]))
        sizes, hashes, filled = [], np.zeros(len(points), dtype=np.uint32), np.zeros(len(points), dtype=bool)
        for n, factor in enumerate(_FACTORS):
            # The padding keeps n-grams inside their text.
            hashes[: len(points) - n] += points[n:] * factor
            filled[: len(points) - n] |= points[n:] > 0
            mixed = (hashes ^ (hashes >> np.uint32(15))) * np.uint32(0x2C1B3C6D) + np.uint32(n)
            kept = np.flatnonzero(filled)
            sizes.append(((mixed[kept] >> np.uint32(32 - BUCKET_BITS)).astype(np.int32), np.searchsorted(kept, starts), np.diff(np.searchsorted(kept, np.append(starts, len(points))))))
        yield sizes


def document_frequencies(docs: DataFrame) -> tuple[np.ndarray, int]:
    """In how many texts each bucket occurs, and the number of texts; each task sends sums only."""

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        letters, total, texts = letter_table(), np.zeros(1 << BUCKET_BITS, dtype=np.int64), 0
        for batch in batches:
            texts += len(batch)
            for sizes in ngram_buckets(batch.column("text"), letters):
                for at in range(len(sizes[0][1])):
                    seen = np.zeros(1 << BUCKET_BITS, dtype=bool)
                    for buckets, starts, counts in sizes:
                        seen[buckets[starts[at] : starts[at] + counts[at]]] = True
                    total += seen
        found = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(np.append(found, -1)), pa.array(np.append(total[found], texts))], names=["bucket", "texts"])

    rows = docs.select("text").mapInArrow(counted, "bucket long, texts long").groupBy("bucket").agg(F.sum("texts").alias("texts")).collect()
    frequencies, texts = np.zeros(1 << BUCKET_BITS), 0
    for row in rows:
        if row.bucket < 0:
            texts = row.texts
        else:
            frequencies[row.bucket] = row.texts
    return frequencies, texts


@dataclass(frozen=True)
class LanguageModel:
    languages: tuple[str, ...]
    #: Per bucket and language, with the inverse document frequency and the temperature worked in.
    weights: np.ndarray
    biases: np.ndarray

    def predict(self, texts: pa.Array, letters: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The place of each text's language (-1: no letters) and its probability."""
        places, scores = [], []
        for sizes in ngram_buckets(texts, letters):
            total = sum(counts for _, _, counts in sizes)
            logits = np.zeros((len(total), len(self.languages)))
            for buckets, _, counts in sizes:
                some = np.flatnonzero(counts)
                if len(some):
                    firsts = np.concatenate(([0], np.cumsum(counts[some])[:-1]))
                    for k in range(len(self.languages)):
                        logits[some, k] += np.add.reduceat(self.weights[k][buckets], firsts, dtype=np.float64)
            logits = logits / np.maximum(total, 1)[:, None] + self.biases
            odds = np.exp(logits - logits.max(axis=1, keepdims=True))
            places.append(np.where(total > 0, odds.argmax(axis=1), -1))
            scores.append(np.where(total > 0, odds.max(axis=1) / odds.sum(axis=1), 0.0))
        return np.concatenate(places or [np.zeros(0, int)]), np.concatenate(scores or [np.zeros(0)])

    def column(self, text: Column, once: bool = False) -> Column:
        """(language, score) of a text column.

        With ``once`` a query that filters by the result and also returns it does not run the model a second
        time for the filter, at the price that the filter isn't moved towards the scan.
        """
        model, kept = self, {}

        @F.arrow_udf("struct<language: string, score: double>")
        def predicted(texts: pa.Array) -> pa.Array:
            if not model.languages:
                return pa.StructArray.from_arrays([pa.array([UNKNOWN] * len(texts)), pa.array([0.0] * len(texts))], names=["language", "score"])
            if "letters" not in kept:
                kept["letters"] = letter_table()
            places, scores = model.predict(texts, kept["letters"])
            names = pa.array([*model.languages, UNKNOWN]).take(pa.array(places % (len(model.languages) + 1)))
            return pa.StructArray.from_arrays([names, pa.array(scores)], names=["language", "score"])

        return (predicted.asNondeterministic() if once else predicted)(text)


def fit_languages(
    docs: DataFrame, documents: int = FITTED_DOCUMENTS, passes: int = 3, rate: float = 0.3, l1: float = 1e-3, l2: float = 1e-3
) -> LanguageModel:
    """Fit on documents (doc_id, text, lang) whose lang is not null."""
    known = docs.where("lang is not null")
    sample = labelled_sample(known, None, "lang", documents)
    if not sample:
        return LanguageModel((), np.zeros((0, 0)), np.zeros(0))
    frequencies, texts = document_frequencies(known)
    rarity = np.log((1 + texts) / (1 + frequencies)) + 1
    languages = tuple(sorted({lang for _, lang in sample}))
    letters, vectors = letter_table(), []
    for text, lang in sample:
        (sizes,) = ngram_buckets(pa.array([text]), letters)
        found, counts = np.unique(np.concatenate([buckets for buckets, _, _ in sizes]), return_counts=True)
        if len(found):
            vectors.append((found, SCALE * counts / counts.sum() * rarity[found], languages.index(lang)))
    order = np.random.default_rng(7).permutation(len(vectors))
    kept_out, fitted = order[: len(order) // 5], order[len(order) // 5 :]
    # Per coordinate: z gathers corrected slopes, n squared slopes.  The last row is the bias.
    z, n = np.zeros((len(rarity) + 1, len(languages))), np.zeros((len(rarity) + 1, len(languages)))

    def weights(at: np.ndarray) -> np.ndarray:
        shrunk = np.sign(z[at]) * np.maximum(np.abs(z[at]) - l1, 0)
        return -shrunk / ((1 + np.sqrt(n[at])) / rate + l2)

    for _ in range(passes):
        for item in fitted:
            found, values, right = vectors[item]
            at, values = np.append(found, len(rarity)), np.append(values, 1.0)
            now = weights(at)
            logits = values @ now
            error = np.exp(logits - logits.max())
            error /= error.sum()
            error[right] -= 1
            slopes = values[:, None] * error
            grown = n[at] + slopes**2
            z[at] += slopes - (np.sqrt(grown) - np.sqrt(n[at])) / rate * now
            n[at] = grown
    final = weights(np.arange(len(rarity) + 1))
    heat = _temperature([(values @ final[found] + final[-1], right) for found, values, right in (vectors[i] for i in kept_out)])
    table = (final[:-1] * rarity[:, None] * SCALE / heat).T.astype(np.float32)
    return LanguageModel(languages, np.ascontiguousarray(table), final[-1] / heat)


def _temperature(results: list[tuple[np.ndarray, int]]) -> float:
    """The divisor of the logits that makes held-out labels likeliest."""

    def loss(heat: float) -> float:
        return sum(math.log(np.exp((logits - logits.max()) / heat).sum()) - (logits[right] - logits.max()) / heat for logits, right in results)

    return min(np.geomspace(0.25, 8, 41), key=loss) if results else 1.0


def predict_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Per document (doc_id, text): doc_id, lang_pred and score."""
    return docs.select("doc_id", model.column(F.col("text")).alias("found")).select("doc_id", F.col("found.language").alias("lang_pred"), "found.score")
