"""Digests of words and word windows of whole Arrow batches with numpy.

A text is scanned once as bytes. Running sums of byte codes times powers of an
odd number give the digest of any stretch as a difference, so neither words
nor windows are looped over in Python.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Bytes of text handled at once; a batch is cut into slices of about this size.
SLICE_BYTES = 2_000_000

_SPACE = np.zeros(256, dtype=bool)
_SPACE[[0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D]] = True
_BASE, _WORD_BASE = 0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F


def mix(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly (the finalizer of splitmix64)."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


_CODES = mix(np.arange(1, 257, dtype=np.uint64))
_LOWER_CODES = _CODES.copy()
_LOWER_CODES[ord("A") : ord("Z") + 1] = _CODES[ord("a") : ord("z") + 1]


class _Stretches:
    """Digest of any stretch of a sequence, from running sums."""

    def __init__(self, values: np.ndarray, base: int):
        powers = np.full(len(values) + 1, base, dtype=np.uint64)
        powers[0] = 1
        self.sums = np.zeros(len(values) + 1, dtype=np.uint64)
        np.cumsum(values * np.cumprod(powers)[:-1], out=self.sums[1:])
        powers[1:] = pow(base, -1, 1 << 64)
        self.back = np.cumprod(powers)

    def __call__(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        return mix((self.sums[end] - self.sums[start]) * self.back[start] + (end - start).astype(np.uint64))


class Words:
    """Word digests of several texts: text ``i`` has the words
    ``bounds[i]`` to ``bounds[i + 1]``."""

    def __init__(self, digests: np.ndarray, bounds: np.ndarray):
        self.digests, self.bounds = digests, bounds

    def windows(self) -> _Stretches:
        return _Stretches(self.digests, _WORD_BASE)


def hashed_words(texts: pa.Array, lower: bool = False) -> Words:
    """Words of each text; null texts have none. ``lower`` ignores the case of A to Z."""
    texts = texts.cast(pa.large_string()).fill_null("")
    offsets = np.frombuffer(texts.buffers()[1], dtype=np.int64)[texts.offset : texts.offset + len(texts) + 1]
    first, last = int(offsets[0]), int(offsets[-1])
    if first == last:
        return Words(np.zeros(0, dtype=np.uint64), np.zeros(len(texts) + 1, dtype=np.int64))
    data = np.frombuffer(texts.buffers()[2], dtype=np.uint8)[first:last]
    offsets = offsets - first
    inside = ~_SPACE[data]
    begins, ends = inside.copy(), inside.copy()
    begins[1:] &= ~inside[:-1]
    ends[:-1] &= ~inside[1:]
    borders = offsets[(offsets > 0) & (offsets < len(data))]
    begins[borders] = inside[borders]
    ends[borders - 1] = inside[borders - 1]
    start, end = np.flatnonzero(begins), np.flatnonzero(ends) + 1
    digests = _Stretches((_LOWER_CODES if lower else _CODES)[data], _BASE)(start, end)
    return Words(digests, np.searchsorted(start, offsets))


def slices(batch: pa.RecordBatch, column: str = "text") -> Iterator[pa.RecordBatch]:
    """Parts of a batch with about ``SLICE_BYTES`` of text each."""
    sizes = np.cumsum(pc.binary_length(batch.column(column)).fill_null(0).to_numpy(zero_copy_only=False).astype(np.int64))
    start = 0
    while start < len(sizes):
        done = sizes[start - 1] if start else 0
        end = max(start + 1, int(np.searchsorted(sizes, done + SLICE_BYTES, side="right")))
        yield batch.slice(start, end - start)
        start = end
