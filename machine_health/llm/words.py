"""Vectorised word splitting and hashing over Arrow text columns.

Words are maximal runs of bytes other than ASCII white space (space and the
five control characters from tab to carriage return), with A-Z folded to lower
case.  They are handled as 64-bit hashes computed with numpy over the UTF-8
bytes, so a task never builds a Python object per word.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Bytes of text handled at once, which bounds the memory of a task.
CHUNK_BYTES = 1 << 19

_BASE = 0x9E3779B97F4A7C15
_BASE_INVERSE = pow(_BASE, -1, 1 << 64)
_powers: dict[int, np.ndarray] = {}


class Words(NamedTuple):
    """Words of a chunk: the row each is in, its byte span, and its hash."""

    row: np.ndarray
    start: np.ndarray
    end: np.ndarray
    hash: np.ndarray


def text_chunks(column: pa.Array, max_bytes: int = CHUNK_BYTES) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Slices of a string column as ``(first row, bytes, row offsets)``.

    Null texts count as empty.  A slice holds whole rows: at most ``max_bytes``,
    or one longer text.
    """
    column = pc.fill_null(column.cast(pa.large_string()), "")
    if not len(column):
        return
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64)[column.offset : column.offset + len(column) + 1]
    data = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    first = 0
    while first < len(column):
        last = max(first + 1, int(np.searchsorted(offsets, offsets[first] + max_bytes, "right")) - 1)
        yield first, data[offsets[first] : offsets[last]], offsets[first : last + 1] - offsets[first]
        first = last


def mix(h: np.ndarray) -> np.ndarray:
    """Spread every input bit over the whole 64-bit word."""
    h = (h ^ (h >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    h = (h ^ (h >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return h ^ (h >> np.uint64(32))


def _byte_values(fold_case: bool) -> np.ndarray:
    codes = np.arange(256, dtype=np.uint64)
    if fold_case:
        codes[65:91] += np.uint64(32)
    return mix(codes + np.uint64(0x51ED270B))


_FOLDED, _EXACT = _byte_values(True), _byte_values(False)
_BLANK = np.isin(np.arange(256), [9, 10, 11, 12, 13, 32])
_PUNCTUATION = np.array([c < 128 and not chr(c).isalnum() for c in range(256)])


def powers(n: int, inverse: bool = False) -> np.ndarray:
    """The first ``n`` powers of the hash base, or of its inverse, modulo 2**64."""
    have = _powers.get(inverse)
    if have is None or len(have) < n:
        have = np.full(max(n, CHUNK_BYTES + 1), _BASE_INVERSE if inverse else _BASE, np.uint64)
        have[0] = 1
        have = np.multiply.accumulate(have)
        if len(have) <= 4 * CHUNK_BYTES:
            _powers[inverse] = have
    return have[:n]


def prefix_hashes(data: np.ndarray, fold_case: bool = False) -> np.ndarray:
    """``H`` such that ``span_hashes(H, s, e)`` depends only on the bytes from s to e."""
    values = (_FOLDED if fold_case else _EXACT)[data]
    values *= powers(len(data))
    out = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(values, out=out[1:])
    return out


def span_hashes(prefix: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    return mix((prefix[end] - prefix[start]) * powers(len(prefix), inverse=True)[start])


def split_words(data: np.ndarray, offsets: np.ndarray, fold_case: bool = True, punctuation: bool = True) -> Words:
    """All words of a chunk in text order; no word crosses from one row to the next.

    With ``punctuation=False`` every ASCII character but letters and digits
    separates words.
    """
    solid = ~(_BLANK if punctuation else _PUNCTUATION)[data]
    begins, ends = solid.copy(), solid.copy()
    begins[1:] &= ~solid[:-1]
    ends[:-1] &= ~solid[1:]
    edge = offsets[1:-1]
    edge = edge[(edge > 0) & (edge < len(data))]
    begins[edge] = solid[edge]
    ends[edge - 1] = solid[edge - 1]
    start, end = np.flatnonzero(begins), np.flatnonzero(ends) + 1
    row = np.searchsorted(offsets, start, "right") - 1
    return Words(row, start, end, span_hashes(prefix_hashes(data, fold_case), start, end))


def row_sums(values: np.ndarray, row: np.ndarray, n_rows: int) -> np.ndarray:
    """Sums of ``values`` (one or more columns) by ``row``, which is ascending."""
    out = np.zeros((n_rows, *values.shape[1:]), np.float64)
    if len(row):
        first = np.flatnonzero(np.r_[True, row[1:] != row[:-1]])
        out[row[first]] = np.add.reduceat(values, first, axis=0, dtype=np.float64)
    return out


def shingles(words: Words, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the runs of ``n`` words of each row, and their rows.

    A row of fewer words, but at least one, has one shingle of all its words.
    """
    h, row = words.hash, words.row
    count = np.bincount(row) if len(row) else np.zeros(0, np.int64)
    short = count[row] < n
    first = np.r_[True, row[1:] != row[:-1]] if len(row) else np.zeros(0, bool)
    full = np.zeros(len(h), bool)
    if len(h) >= n:
        full[: len(h) - n + 1] = row[: len(h) - n + 1] == row[n - 1 :]
    out = h.copy()
    at = np.flatnonzero(full)
    total = h[at].copy()
    for k in range(1, n):
        total = total * np.uint64(0x9FB21C651E98DF25) + h[at + k]
    out[at] = total
    few = np.flatnonzero(short & first)
    for k in range(1, n - 1):
        more = few[count[row[few]] > k]
        out[more] = out[more] * np.uint64(0x9FB21C651E98DF25) + h[more + k] + np.uint64(k)
    keep = full | (short & first)
    return mix(out[keep]), row[keep]
