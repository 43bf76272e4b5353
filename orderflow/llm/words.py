"""Words of a batch of texts as numpy arrays: where they lie, what they hash to.

Texts arrive in Arrow batches.  A batch is cut into slices of bounded size, the
bytes of a slice are split into words in one pass, and every word gets a 64-bit
hash, so the operators that compare word sequences work on integer arrays and
not on Python strings.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 4 << 20
_PIECE = 1 << 14

_random = np.random.default_rng(0x5EED)
_BYTE_CODES = _random.integers(1, 2**64, 256, dtype=np.uint64)
_PLACE_CODES = _random.integers(1, 2**64, 64, dtype=np.uint64) | np.uint64(1)
_BASE = 0x9E3779B97F4A7C15


def byte_set(*ranges: tuple[int, int]) -> np.ndarray:
    """A table telling for each byte whether it lies in one of the inclusive ranges."""
    table = np.zeros(256, dtype=bool)
    for low, high in ranges:
        table[low : high + 1] = True
    return table


#: Everything but the space and the five ASCII line and tab characters.
NON_SPACE = ~byte_set((0x20, 0x20), (0x09, 0x0D))
#: ASCII digits, lower-case ASCII letters and every byte of a non-ASCII character.
LOWER_ALNUM = byte_set((0x30, 0x39), (0x61, 0x7A), (0x80, 0xFF))
_TO_LOWER = np.arange(256, dtype=np.uint8)
_TO_LOWER[0x41:0x5B] += 32


class Words(NamedTuple):
    """Words of several texts, in order."""

    data: np.ndarray  # bytes of all texts
    starts: np.ndarray  # first byte of each word
    ends: np.ndarray  # byte after each word
    first: np.ndarray  # first word of each text, and the number of words

    def counts(self) -> np.ndarray:
        return np.diff(self.first)

    def text_end(self) -> np.ndarray:
        """For each word, the index after the last word of its text."""
        return np.repeat(self.first[1:], self.counts())


def slices(batch: pa.RecordBatch, column: str, size: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut a batch into runs of rows with about ``size`` bytes in ``column``; a longer text stands alone."""
    if not batch.num_rows:
        return
    lengths = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
    total = np.cumsum(lengths, dtype=np.int64)
    start = 0
    while start < batch.num_rows:
        before = total[start - 1] if start else 0
        stop = max(start + 1, int(np.searchsorted(total, before + size, side="right")))
        yield batch.slice(start, stop - start)
        start = stop


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of all texts (null: none) and the offset of each text in them."""
    filled = pc.fill_null(texts.cast(pa.large_binary()), b"")
    _, offsets, data = filled.buffers()
    at = np.frombuffer(offsets, dtype=np.int64)[filled.offset : filled.offset + len(filled) + 1]
    if data is None or at[0] == at[-1]:
        return np.zeros(0, dtype=np.uint8), np.zeros(len(filled) + 1, dtype=np.int64)
    return np.frombuffer(data, dtype=np.uint8)[at[0] : at[-1]], at - at[0]


def split_words(texts: pa.Array, word_bytes: np.ndarray = NON_SPACE, lower: bool = False) -> Words:
    """Split texts into maximal runs of ``word_bytes``; ``lower`` first lower-cases A to Z."""
    data, offsets = text_bytes(texts)
    if lower:
        data = _TO_LOWER[data]
    inside = np.zeros(len(data) + 2, dtype=bool)
    inside[1:-1] = word_bytes[data]
    starts = inside[1:] & ~inside[:-1]
    ends = ~inside[1:] & inside[:-1]
    edges = offsets[1:-1]
    edges = edges[inside[edges] & inside[edges + 1]]  # two texts meet inside a run
    starts[edges] = True
    ends[edges] = True
    starts, ends = np.flatnonzero(starts), np.flatnonzero(ends)
    return Words(data, starts, ends, np.searchsorted(starts, offsets))


def mix(values: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 output bits."""
    values = values ^ (values >> np.uint64(30))
    values *= np.uint64(0xBF58476D1CE4E5B9)
    values ^= values >> np.uint64(27)
    values *= np.uint64(0x94D049BB133111EB)
    values ^= values >> np.uint64(31)
    return values


def _powers(base: int, count: int) -> np.ndarray:
    out = np.ones(count, dtype=np.uint64)
    out[1:] = base
    return np.multiply.accumulate(out)


_UP, _DOWN = _powers(_BASE, _PIECE + 1), _powers(pow(_BASE, -1, 1 << 64), _PIECE + 1)


def word_hashes(words: Words) -> np.ndarray:
    """A 64-bit hash of each word's bytes, from differences of one running polynomial sum."""
    out = np.empty(len(words.starts), dtype=np.uint64)
    at = 0
    while at < len(out):
        base = words.starts[at]
        stop = max(at + 1, int(np.searchsorted(words.ends, base + _PIECE, side="right")))
        size = int(words.ends[stop - 1] - base)
        up, down = (_UP, _DOWN) if size <= _PIECE else (_powers(_BASE, size), _DOWN)  # a longer piece is one word
        sums = np.zeros(size + 1, dtype=np.uint64)
        np.cumsum(_BYTE_CODES[words.data[base : base + size]] * up[:size], out=sums[1:])
        start, end = words.starts[at:stop] - base, words.ends[at:stop] - base
        out[at:stop] = (sums[end] - sums[start]) * down[start]
        at = stop
    return mix(out)


def window_hashes(hashes: np.ndarray, width: int) -> np.ndarray:
    """A 64-bit hash of each run of ``width`` words, by the index of its first word."""
    count = len(hashes) - width + 1
    if count <= 0:
        return np.zeros(0, dtype=np.uint64)
    total = np.zeros(count, dtype=np.uint64)
    for place in range(width):
        total += hashes[place : place + count] * _PLACE_CODES[place]
    return mix(total)


def whole_windows(words: Words, width: int) -> np.ndarray:
    """Which windows, by first word, end inside the text in which they start."""
    count = max(0, len(words.starts) - width + 1)
    return np.arange(width, count + width) <= words.text_end()[:count]


def covered(starts: np.ndarray, lengths: np.ndarray | int, count: int) -> np.ndarray:
    """Which of ``count`` words lie in one of the runs given by first word and length."""
    change = np.zeros(count + 1, dtype=np.int64)
    np.add.at(change, starts, 1)
    np.add.at(change, starts + lengths, -1)
    return np.cumsum(change[:-1]) > 0
