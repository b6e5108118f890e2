"""Word shingles of whole text columns as 64-bit hashes, computed over Arrow buffers with numpy.

A word is a run of bytes other than space, tab, newline, vertical tab, form feed and carriage
return, after lower-casing A-Z.  Text stays in its UTF-8 buffer; no Python string is made.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

#: Texts are hashed together up to about this many bytes; one longer text is hashed alone.
BLOCK_BYTES = 1 << 21

_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_INVERSE = np.uint64(pow(0x9E3779B97F4A7C15, -1, 1 << 64))
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_SPACE = np.zeros(256, dtype=bool)
_SPACE[[9, 10, 11, 12, 13, 32]] = True


def mixed(values: np.ndarray) -> np.ndarray:
    """Scatter 64-bit values over the whole range (the finaliser of splitmix64)."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


_BYTE_VALUES = mixed(np.arange(1, 257, dtype=np.uint64) * _MULTIPLIER)[_LOWER]


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of a string column, and where each text starts (one more entry at the end)."""
    column = column.cast(pa.large_string()).fill_null("")
    offsets = np.frombuffer(column.buffers()[1], dtype=np.int64)[column.offset : column.offset + len(column) + 1]
    data = column.buffers()[2]
    return (np.frombuffer(data, dtype=np.uint8) if data else np.zeros(0, np.uint8)), offsets


def blocks(offsets: np.ndarray, limit: int = BLOCK_BYTES) -> Iterator[tuple[int, int]]:
    """Ranges of consecutive texts that hold about ``limit`` bytes each."""
    first, texts = 0, len(offsets) - 1
    while first < texts:
        last = max(first + 1, int(np.searchsorted(offsets, offsets[first] + limit, side="right")) - 1)
        yield first, min(last, texts)
        first = min(last, texts)


def word_hashes(data: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """One hash per word of consecutive texts, and the index of each text's first word.

    ``starts`` are the texts' offsets in ``data``, with the end of the last.  Each word is a
    polynomial over its bytes, read off running sums, so the cost does not depend on word length.
    """
    base, end = int(starts[0]), int(starts[-1])
    data = data[base:end]
    edges = np.zeros(len(data) + 1, dtype=bool)
    edges[starts - base] = True
    inside = ~_SPACE[data]
    before = np.concatenate(([False], inside))
    after = np.concatenate((inside, [False]))
    begins = np.flatnonzero(after & (~before | edges))
    ends = np.flatnonzero(before & (~after | edges))
    powers = np.full(len(data), _MULTIPLIER, dtype=np.uint64)
    if len(powers):
        powers[0] = 1
    np.cumprod(powers, out=powers)
    sums = np.concatenate((np.zeros(1, np.uint64), np.cumsum(_BYTE_VALUES[data] * powers, dtype=np.uint64)))
    inverse = np.full(len(data) + 1, _INVERSE, dtype=np.uint64)
    inverse[0] = 1
    np.cumprod(inverse, out=inverse)
    return mixed((sums[ends] - sums[begins]) * inverse[begins]), np.searchsorted(begins, starts - base)


def shingle_sets(column: pa.Array, size: int = 5) -> Iterator[np.ndarray]:
    """Each text's distinct shingles of ``size`` words, as sorted hashes.

    A text with fewer words is one shingle, its whole sequence.  A text without words, or a
    null, has an empty set.
    """
    data, offsets = text_bytes(column)
    weights = mixed(np.arange(1, size + 1, dtype=np.uint64)) | np.uint64(1)
    for first, last in blocks(offsets):
        words, at = word_hashes(data, offsets[first : last + 1])
        windows = max(0, len(words) - size + 1)
        hashes = np.zeros(windows, dtype=np.uint64)
        for k, weight in enumerate(weights):
            hashes += words[k : k + windows] * weight
        hashes = mixed(hashes)
        for low, high in zip(at[:-1], at[1:], strict=True):
            if high - low >= size:
                found = np.sort(hashes[low : high - size + 1])
                yield found[np.concatenate(([True], found[1:] != found[:-1]))]
            elif high > low:
                yield mixed((words[low:high] * weights[: high - low]).sum(dtype=np.uint64, keepdims=True))
            else:
                yield np.zeros(0, dtype=np.uint64)
