"""Vectorised handling of text columns: byte buffers, words and their hashes.

Texts arrive as Arrow string columns.  ``slices`` cuts a column into pieces of a few
megabytes that share one contiguous byte buffer, so the functions here work on all
documents of a piece at once.  A null text counts as an empty one.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

SLICE_BYTES = 1 << 20

SPACE = np.zeros(256, bool)
SPACE[[9, 10, 11, 12, 13, 32]] = True

#: Bytes with A-Z lower-cased, all others unchanged.
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32


class Slice(NamedTuple):
    """Documents ``first`` .. ``first + len(offsets) - 2`` of a batch; document i holds
    ``data[offsets[i]:offsets[i + 1]]``."""

    first: int
    data: np.ndarray
    offsets: np.ndarray


class Words(NamedTuple):
    """Byte spans of words and, for each document, the range of its words."""

    start: np.ndarray
    end: np.ndarray
    bounds: np.ndarray


def buffer_of(column: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """The bytes and offsets (from 0) of a string or binary column, nulls as empty."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    if isinstance(column, pa.ChunkedArray):
        column = pa.concat_arrays(column.chunks)
    large = pa.types.is_large_string(column.type) or pa.types.is_large_binary(column.type)
    if column.null_count:
        column = column.fill_null("" if "string" in str(column.type) else b"")
    if not len(column):
        return np.empty(0, np.uint8), np.zeros(1, np.int64)
    _, where, body = column.buffers()
    offsets = np.frombuffer(where, np.int64 if large else np.int32)
    offsets = offsets[column.offset:column.offset + len(column) + 1].astype(np.int64)
    data = np.frombuffer(body, np.uint8) if body is not None else np.empty(0, np.uint8)
    return data[offsets[0]:offsets[-1]], offsets - offsets[0]


def slices(column: pa.Array | pa.ChunkedArray, limit: int = SLICE_BYTES) -> Iterator[Slice]:
    """Pieces of about ``limit`` bytes; a document is never cut."""
    data, offsets = buffer_of(column)
    first, n = 0, len(offsets) - 1
    while first < n:
        last = int(np.searchsorted(offsets, offsets[first] + limit, "right")) - 1
        last = min(n, max(last, first + 1))
        own = offsets[first:last + 1]
        yield Slice(first, data[own[0]:own[-1]], own - own[0])
        first = last


def pieces(text: bytes, size: int = 1 << 20) -> Iterator[bytes]:
    """A text whose terms are parted by spaces, in pieces that cut no term."""
    start = 0
    while len(text) - start > size:
        end = text.find(b" ", start + size)
        if end < 0:
            break
        yield text[start:end]
        start = end
    yield text[start:]


def words(data: np.ndarray, offsets: np.ndarray) -> Words:
    """Words of every document; a word never crosses from one document to the next."""
    if not len(data):
        return Words(np.empty(0, np.int64), np.empty(0, np.int64), np.zeros(len(offsets), np.int64))
    solid = ~SPACE[data]
    begins = np.empty(len(data), bool)
    begins[0] = True
    np.logical_not(solid[:-1], out=begins[1:])
    firsts = offsets[:-1][offsets[:-1] < offsets[1:]]
    begins[firsts] = True
    ends = np.empty(len(data), bool)
    ends[-1] = True
    np.logical_not(solid[1:], out=ends[:-1])
    ends[firsts[firsts > 0] - 1] = True
    begins &= solid
    ends &= solid
    start = np.flatnonzero(begins)
    return Words(start, np.flatnonzero(ends) + 1, np.searchsorted(start, offsets))


#: Values that ``mix`` handles at once, so that they stay in the cache.
_MIXED = 1 << 14


def mix(x: np.ndarray) -> np.ndarray:
    """A bijection on 64-bit values whose every output bit depends on every input bit."""
    out = np.array(x, np.uint64, order="C")
    flat = out.reshape(-1)
    shifted = np.empty(min(_MIXED, len(flat)), np.uint64)
    for i in range(0, len(flat), _MIXED):
        part = flat[i:i + _MIXED]
        own = shifted[:len(part)]
        part ^= np.right_shift(part, np.uint64(30), out=own)
        part *= np.uint64(0xBF58476D1CE4E5B9)
        part ^= np.right_shift(part, np.uint64(27), out=own)
        part *= np.uint64(0x94D049BB133111EB)
        part ^= np.right_shift(part, np.uint64(31), out=own)
    return out


_BASE = 0x9E3779B97F4A7C15 | 1
_UNBASE = pow(_BASE, -1, 1 << 64)
_VALUE = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(0x632BE59BD9B4E019))
_powers: dict[int, np.ndarray] = {}


def _power(base: int, n: int) -> np.ndarray:
    """base ** 0 .. base ** n, modulo 2 ** 64."""
    if base not in _powers or len(_powers[base]) <= n:
        out = np.full(max(n, SLICE_BYTES) + 1, base, np.uint64)
        out[0] = 1
        _powers[base] = np.multiply.accumulate(out)
    return _powers[base][:n + 1]


def _sums(data: np.ndarray) -> np.ndarray:
    """Weighted sums of the bytes before each place."""
    total = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(_VALUE[data] * _power(_BASE, len(data))[:-1], out=total[1:])
    return total


def span_hashes(data: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """A 64-bit hash of the bytes of each span, equal for equal bytes anywhere."""
    total = _sums(data)
    own = (total[end] - total[start]) * _power(_UNBASE, len(data))[start]
    return mix(own + (end - start).astype(np.uint64))


def window_hashes(data: np.ndarray, edges: np.ndarray, n: int) -> np.ndarray:
    """``span_hashes`` from each of the ascending ``edges`` to the n-th after it."""
    total = _sums(data)[edges]
    own = (total[n:] - total[:-n]) * _power(_UNBASE, len(data))[edges[:-n]]
    return mix(own + (edges[n:] - edges[:-n]).astype(np.uint64))


def follow(a: np.ndarray, b: np.ndarray, salt: int = 1) -> np.ndarray:
    """Hashes of the sequences "a, then b"."""
    return mix(a * np.uint64(0xD6E8FEB86659FD93) + b + np.uint64(salt))


def owner(bounds: np.ndarray) -> np.ndarray:
    """For each item, the document whose range in ``bounds`` holds it."""
    return np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))


def ragged(start: np.ndarray, length: np.ndarray) -> np.ndarray:
    """The indices start[0], start[0] + 1, .. for length[0] places, then start[1], .."""
    out = np.cumsum(length) - length
    return np.repeat(start - out, length) + np.arange(int(length.sum()))
