"""Word and byte hashing over Arrow text columns with numpy.

Everything works on the UTF-8 buffer of a whole slice of texts at once, so the
cost per word is a few array operations. Slices are cut by size
(:func:`slices`), which bounds memory whatever the length of single texts.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 1 << 18  # the arrays over a slice then stay in the processor's cache
_BASE = 0x9E3779B97F4A7C15  # odd, so it has an inverse modulo 2**64


def large_text(column: pa.Array) -> pa.Array:
    """The column as large strings; null becomes the empty text."""
    return pc.fill_null(pc.cast(column, pa.large_string()), "")


def buffers(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """(bytes, offsets) of a large string column, offsets from 0."""
    offsets = np.frombuffer(column.buffers()[1], np.int64, len(column) + 1 + column.offset)
    offsets = offsets[column.offset :]
    data = column.buffers()[2]
    whole = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    return whole[offsets[0] : offsets[-1]], offsets - offsets[0]


def slices(batch: pa.RecordBatch, column: str, size: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """The batch in consecutive parts of at most ``size`` text bytes, or one row."""
    lengths = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
    ends = np.cumsum(lengths.astype(np.int64))
    start = 0
    while start < len(lengths):
        before = ends[start - 1] if start else 0
        stop = max(start + 1, int(np.searchsorted(ends, before + size, "right")))
        yield batch.slice(start, stop - start)
        start = stop


@lru_cache(maxsize=2)
def byte_codes(fold: bool) -> np.ndarray:
    """A random odd 64-bit number for each byte; with ``fold``, A-Z share those of a-z."""
    table = np.random.default_rng(20_011).integers(1, 2**63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
    if fold:
        table[65:91] = table[97:123]
    return table


def _powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the base and of its inverse, for at least ``n`` positions."""
    size = 1 << max(16, (n - 1).bit_length())
    return _power_table(size) if size <= 1 << 22 else _power_table.__wrapped__(size)


@lru_cache(maxsize=4)
def _power_table(size: int) -> tuple[np.ndarray, np.ndarray]:
    out = []
    for base in (_BASE, pow(_BASE, -1, 1 << 64)):
        table = np.full(size, base, np.uint64)
        table[0] = 1
        out.append(np.multiply.accumulate(table))
    return out[0], out[1]


def mix(x: np.ndarray) -> np.ndarray:
    """A one-to-one scrambling of 64-bit numbers."""
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


def distinct(values: np.ndarray) -> np.ndarray:
    """The sorted distinct numbers."""
    values = np.sort(values)
    return values[np.concatenate([values[:1] == values[:1], values[1:] != values[:-1]])]


def numbered(values: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(sorted distinct numbers, one place of each, which of them each value is)."""
    order = np.argsort(values)
    held = values[order]
    new = np.concatenate([held[:1] == held[:1], held[1:] != held[:-1]])
    number = np.empty(len(values), np.int64)
    number[order] = np.cumsum(new) - 1
    return held[new], order[new], number


def rolling(data: np.ndarray, table: np.ndarray) -> np.ndarray:
    """Prefix sums from which :func:`span_hash` takes the hash of any span."""
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(table[data] * _powers(len(data) + 1)[0][: len(data)], out=sums[1:])
    return sums


def span_hash(sums: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hashes of the spans [start, end): equal spans give equal numbers."""
    return (sums[ends] - sums[starts]) * _powers(len(sums))[1][starts]


def byte_set(pattern: bytes) -> np.ndarray:
    """Which of the 256 bytes match a one-byte pattern, as flags."""
    return np.array([re.fullmatch(pattern, bytes([b]), re.DOTALL) is not None for b in range(256)])


NOT_SPACE = byte_set(rb"[^\x20\x09-\x0D]")


def word_spans(data: np.ndarray, offsets: np.ndarray, inside: np.ndarray = NOT_SPACE) -> tuple[np.ndarray, np.ndarray]:
    """(starts, ends) of the maximal stretches of ``inside`` bytes; none reaches over two texts."""
    here = np.zeros(len(data) + 2, bool)
    here[1:-1] = inside[data]
    starts = here[1:-1] & ~here[:-2]
    ends = here[1:-1] & ~here[2:]
    filled = offsets[:-1][offsets[1:] > offsets[:-1]]
    starts[filled] = here[1:-1][filled]
    last = filled[filled > 0] - 1
    ends[last] = here[1:-1][last]
    return np.flatnonzero(starts), np.flatnonzero(ends) + 1


def words(
    data: np.ndarray, offsets: np.ndarray, inside: np.ndarray = NOT_SPACE
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(hashes, starts, first) of the words, by default those between ASCII white space.

    A-Z count as a-z. ``first[i]`` is the number of words before text ``i``
    (one more entry than texts).
    """
    starts, ends = word_spans(data, offsets, inside)
    hashes = mix(span_hash(rolling(data, byte_codes(True)), starts, ends))
    return hashes, starts, np.searchsorted(starts, offsets)


def shingles(hashes: np.ndarray, first: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """(hashes, first) of each run of ``k`` words of a text.

    A text with fewer words has its whole sequence as its one shingle; a text
    without words has none.
    """
    n = np.diff(first)
    counts = np.where(n >= k, n - k + 1, np.minimum(n, 1))
    at = np.zeros(len(first), np.int64)
    np.cumsum(counts, out=at[1:])
    owner = np.repeat(np.arange(len(n)), counts)
    begin = first[owner] + np.arange(at[-1]) - at[owner]
    have = np.minimum(n, k)[owner]
    total = np.zeros(len(begin), np.uint64)
    padded = np.concatenate([hashes, np.zeros(k, np.uint64)])
    for j in range(k):
        factor = np.uint64((2 * j + 1) * 0xC2B2AE3D27D4EB4F & (2**64 - 1) | 1)
        total += np.where(have > j, padded[begin + j], np.uint64(0)) * factor
    return mix(total + have.astype(np.uint64)), at
