"""Word and shingle hashes of Arrow text columns, computed in numpy a few megabytes at a time.

A word is a run of bytes other than space, tab, newline, vertical tab, form feed and
carriage return.  UTF-8 never uses those bytes inside a character, so words can be found
in the encoded text without decoding it.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 4 << 20  # text held at once by the per-batch functions; one longer text is taken alone
SLAB = 1 << 20
SHINGLE = 5
WORD_PATTERN = r"[^\x20\x09-\x0D]+"

SPACE = np.zeros(256, bool)
SPACE[[0x20, *range(0x09, 0x0E)]] = True

_BASE = 0x9E3779B97F4A7C15 | 1
_INVERSE = pow(_BASE, -1, 1 << 64)
_BYTE_VALUES = np.random.default_rng(7).integers(1, 1 << 63, 256, dtype=np.uint64)


def powers(base: int, n: int) -> np.ndarray:
    """base**0 .. base**(n-1) modulo 2**64."""
    out = np.full(n, base % (1 << 64), np.uint64)
    out[:1] = 1
    return np.multiply.accumulate(out)


_POWERS, _INVERSES = powers(_BASE, SLAB), powers(_INVERSE, SLAB)


def running_hash(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Running sums S and inverse powers I: bytes a to b hash to (S[b] - S[a]) * I[a]."""
    n = len(data)
    up, down = (_POWERS, _INVERSES) if n <= SLAB else (powers(_BASE, n), powers(_INVERSE, n))
    total = np.zeros(n + 1, np.uint64)
    np.cumsum(_BYTE_VALUES[data] * up[:n], out=total[1:])
    return total, down


def mix(h: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit hashes (the finaliser of the splitmix64 generator)."""
    h = h ^ (h >> np.uint64(30))
    h = h * np.uint64(0xBF58476D1CE4E5B9)
    h = h ^ (h >> np.uint64(27))
    h = h * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


def text_buffers(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Byte offsets (one more than rows, from 0) and UTF-8 bytes; a null text is empty."""
    column = pc.fill_null(column, "")
    wide = pa.types.is_large_string(column.type)
    _, offsets, data = column.buffers()
    at = np.frombuffer(offsets, np.int64 if wide else np.int32)[column.offset : column.offset + len(column) + 1]
    data = np.frombuffer(data, np.uint8)[at[0] : at[-1]] if data is not None else np.zeros(0, np.uint8)
    return (at - at[0]).astype(np.int64), data


def slices(batches: Iterable[pa.RecordBatch], column: str, limit: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut batches so that each piece holds at most ``limit`` bytes of text, or one longer text."""
    for batch in batches:
        at = text_buffers(batch[column])[0]
        low = 0
        while low < batch.num_rows:
            high = max(low + 1, int(np.searchsorted(at, at[low] + limit, side="right")) - 1)
            yield batch.slice(low, high - low)
            low = high


@dataclass
class Words:
    """All words of a batch in order: row, 64-bit hash, and byte range in the batch's text."""

    row: np.ndarray
    hash: np.ndarray
    start: np.ndarray
    end: np.ndarray


def _span_hashes(data: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """Hashes of many byte ranges of one slab, from one running sum."""
    total, down = running_hash(data)
    return mix((total[end] - total[start]) * down[start] + (end - start).astype(np.uint64))


def range_hashes(data: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """Hashes of many byte ranges in order, about ``SLAB`` bytes at a time."""
    hashes = np.empty(len(start), np.uint64)
    low = 0
    while low < len(start):
        high = max(low + 1, int(np.searchsorted(end, start[low] + SLAB, side="right")))
        at = start[low]
        hashes[low:high] = _span_hashes(data[at : end[high - 1]], start[low:high] - at, end[low:high] - at)
        low = high
    return hashes


def words(offsets: np.ndarray, data: np.ndarray) -> Words:
    """Find and hash the words of a batch, one slab of bytes at a time."""
    inside = ~SPACE[data]
    before = np.empty(len(data), bool)
    before[:1] = False
    before[1:] = inside[:-1]
    edge = offsets[1:-1][offsets[1:-1] < len(data)]
    before[edge] = False  # a new text starts a new word
    start = np.flatnonzero(inside & ~before)
    after = np.empty(len(data), bool)
    after[-1:] = False
    after[:-1] = inside[1:]
    after[edge[edge > 0] - 1] = False
    end = np.flatnonzero(inside & ~after) + 1
    return Words(np.searchsorted(offsets, start, side="right") - 1, range_hashes(data, start, end), start, end)


def shingles(row: np.ndarray, hashes: np.ndarray, size: int = SHINGLE) -> tuple[np.ndarray, np.ndarray]:
    """Index of the first word and hash of every run of ``size`` words within one text."""
    n = len(hashes) - size + 1
    if n <= 0:
        return np.zeros(0, np.int64), np.zeros(0, np.uint64)
    total = np.zeros(n, np.uint64)
    for k in range(size):
        total = total * np.uint64(_BASE) + hashes[k : k + n]
    first = np.flatnonzero(row[:n] == row[size - 1 :])
    return first, mix(total[first])


def per_row(row: np.ndarray, weights: np.ndarray | None, n_rows: int) -> np.ndarray:
    """Sums (or counts) by row as whole numbers."""
    return np.bincount(row, weights, n_rows).astype(np.int64)
