"""Words of Arrow text columns as NumPy arrays: positions, row bounds and 64-bit hashes.

Operators that look at every word of a corpus (shingles, windows, anchors)
work on these arrays instead of Python strings. A word's hash is a polynomial
over its bytes modulo 2**64, finished with a bit mixer, so equal words hash
alike in every task. Texts are cut into slices of a few megabytes (always whole
rows), which bounds a task's memory whatever the Arrow batch size.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

SLICE_BYTES = 2 << 20
_BASE = 0x9E3779B97F4A7C15 | 1
_INVERSE = pow(_BASE, -1, 1 << 64)

SPACES = np.zeros(256, bool)
SPACES[[0x20, *range(0x09, 0x0E)]] = True

# Everything but digits, lower-case ASCII letters and the bytes of non-ASCII characters.
PUNCTUATION = np.zeros(256, bool)
PUNCTUATION[:0x30] = PUNCTUATION[0x3A:0x61] = PUNCTUATION[0x7B:0x80] = True

# Small ASCII letters for capital ones, every other byte unchanged.
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32


def mix(h: np.ndarray) -> np.ndarray:
    """Spread every input bit over the 64 output bits (a fixed bijection)."""
    h = h ^ (h >> np.uint64(33))
    h *= np.uint64(0xFF51AFD7ED558CCD)
    h ^= h >> np.uint64(33)
    h *= np.uint64(0xC4CEB9FE1A85EC53)
    h ^= h >> np.uint64(33)
    return h


@dataclass
class Words:
    """The words of some consecutive rows.

    ``data`` holds the rows' bytes end to end; word ``i`` is
    ``data[start[i]:end[i]]``; row ``r`` has the words ``first[r]`` to
    ``first[r + 1] - 1``; ``hashes`` has one unsigned 64-bit value per word.
    """

    data: np.ndarray
    start: np.ndarray
    end: np.ndarray
    first: np.ndarray
    hashes: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.first)

    def row_of_word(self) -> np.ndarray:
        return np.repeat(np.arange(len(self.first) - 1), self.counts)

    def windows(self, size: int) -> tuple[np.ndarray, np.ndarray]:
        """``(at, hashes)`` of every run of ``size`` consecutive words within one row."""
        n = len(self.hashes) - size + 1
        if n <= 0:
            return np.zeros(0, np.int64), np.zeros(0, np.uint64)
        total = self.hashes[:n].copy()
        for j in range(1, size):
            total *= np.uint64(_BASE)
            total += self.hashes[j : j + n]
        row_end = np.repeat(self.first[1:], self.counts)[:n]
        at = np.flatnonzero(np.arange(n) + size <= row_end)
        return at, mix(total[at])


_powers = np.ones(1, np.uint64)
_inverses = np.ones(1, np.uint64)


def _power_tables(n: int) -> tuple[np.ndarray, np.ndarray]:
    global _powers, _inverses
    if len(_powers) < n:
        size = max(n, SLICE_BYTES + 1)
        out = []
        for base in (_BASE, _INVERSE):
            p = np.full(size, base, np.uint64)
            p[0] = 1
            out.append(np.multiply.accumulate(p))
        _powers, _inverses = out
    return _powers, _inverses


def split_words(texts: pa.Array, lower: bool = False, separators: np.ndarray = SPACES) -> Words:
    """Words of a text column: the longest runs of bytes outside ``separators``. Null counts as empty."""
    texts = texts.cast(pa.large_binary()).fill_null(b"")
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(texts) + 1, texts.offset * 8)
    data = np.frombuffer(data, np.uint8)[offsets[0] : offsets[-1]] if data is not None else np.zeros(0, np.uint8)
    offsets = offsets - offsets[0]
    if lower:
        data = LOWER[data]
    n = len(data)
    inside = ~separators[data]
    starts, ends = inside.copy(), inside.copy()
    starts[1:] &= ~inside[:-1]
    ends[:-1] &= ~inside[1:]
    # A row's first and last byte end a word even where the neighbouring rows touch.
    edge = offsets[(offsets > 0) & (offsets < n)]
    starts[edge] = inside[edge]
    ends[edge - 1] = inside[edge - 1]
    start, end = np.flatnonzero(starts), np.flatnonzero(ends) + 1
    return Words(data, start, end, np.searchsorted(start, offsets), hash_spans(data, start, end))


def hash_spans(data: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """64-bit hash of each ``data[start:end]``."""
    powers, inverses = _power_tables(len(data) + 1)
    total = np.zeros(len(data) + 1, np.uint64)
    np.cumsum((data + np.uint64(1)) * powers[: len(data)], out=total[1:])
    return mix((total[end] - total[start]) * inverses[start])


def take_spans(data: np.ndarray, start: np.ndarray, end: np.ndarray) -> pa.Array:
    """Each ``data[start:end]`` as one binary value."""
    offsets = np.r_[0, np.cumsum(end - start)]
    flat = data[np.arange(offsets[-1]) + np.repeat(start - offsets[:-1], end - start)]
    buffers = [None, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(flat)]
    return pa.Array.from_buffers(pa.binary(), len(start), buffers)


def covered(first: np.ndarray, spans: pa.Array, extra: int) -> np.ndarray:
    """Mask of the words in each row's ``(start, stop + extra)`` spans."""
    steps = np.zeros(first[-1] + 1, np.int64)
    rows = np.repeat(np.arange(len(spans)), spans.value_lengths().fill_null(0).to_numpy(zero_copy_only=False))
    flat = spans.flatten()
    if len(flat):
        begin, end = first[rows], first[rows + 1]
        np.add.at(steps, np.minimum(begin + flat.field("start").to_numpy(), end), 1)
        np.add.at(steps, np.minimum(begin + flat.field("stop").to_numpy() + extra, end), -1)
    return np.cumsum(steps)[:-1] > 0


def slices(batch: pa.RecordBatch, column: str = "text", size: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut a batch into runs of whole rows with about ``size`` bytes of text each."""
    texts = batch.column(batch.schema.get_field_index(column)).cast(pa.large_binary()).fill_null(b"")
    offsets = np.frombuffer(texts.buffers()[1], np.int64, len(texts) + 1, texts.offset * 8)
    at = 0
    while at < len(texts):
        to = max(at + 1, int(np.searchsorted(offsets, offsets[at] + size, "right")) - 1)
        yield batch.slice(at, to - at)
        at = to
