"""Vectorised word and shingle hashing over Arrow string batches.

The functions work on the UTF-8 bytes of a whole batch at once.  A word is a
maximal run of bytes other than space, tab, line feed, vertical tab, form feed
and carriage return; multi-byte characters never contain those bytes.
"""

from __future__ import annotations

import ctypes
from collections.abc import Callable, Iterator
from functools import wraps

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

BLOCK_BYTES = 1 << 21
NOT_SPACE = np.array([b != 32 and not 9 <= b <= 13 for b in range(256)])
_MASK = (1 << 64) - 1
_BASE = 0x9E3779B97F4A7C15
BYTE_CODES = np.random.default_rng(7).integers(1, 1 << 63, 256, dtype=np.uint64) | np.uint64(1)


def batches_of(batches: Iterator[pa.RecordBatch], size: int) -> Iterator[pa.Table]:
    """The same rows in tables of about ``size`` bytes: small batches together, large ones cut between rows."""
    waiting, held = [], 0
    for batch in batches:
        step = max(1, batch.num_rows * size // (4 * batch.nbytes + 1))
        for at in range(0, batch.num_rows, step):
            part = batch.slice(at, step)
            waiting.append(part)
            held += part.nbytes
            if held >= size:
                yield pa.Table.from_batches(waiting)
                waiting, held = [], 0
    if waiting:
        yield pa.Table.from_batches(waiting)


def returning_memory(function: Callable[[Iterator], Iterator]) -> Callable[[Iterator], Iterator]:
    """A partition function that gives memory it no longer needs back to the system at the end.

    Python workers live on for later stages, and would otherwise keep the most that any partition took.
    """

    @wraps(function)
    def run(batches: Iterator) -> Iterator:
        yield from function(batches)
        pa.default_memory_pool().release_unused()
        trim = getattr(ctypes.CDLL(None), "malloc_trim", None)
        if trim:
            trim(0)

    return run


def utf8(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Bytes and offsets of a string column; NULL counts as empty text."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = pc.fill_null(column.cast(pa.large_string()), "")
    offsets = np.frombuffer(column.buffers()[1], np.int64)[column.offset : column.offset + len(column) + 1]
    if not len(offsets):
        return np.empty(0, np.uint8), np.zeros(1, np.int64)
    buffer = column.buffers()[2]
    data = np.frombuffer(buffer, np.uint8) if buffer is not None else np.empty(0, np.uint8)
    return data[offsets[0] : offsets[-1]], offsets - offsets[0]


def lower_ascii(data: np.ndarray) -> np.ndarray:
    """The bytes with A-Z in lower case."""
    return np.where((data >= 65) & (data <= 90), data + 32, data).astype(np.uint8)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values, so that any part of them can serve as a hash."""
    x = x ^ (x >> np.uint64(30))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x = x ^ (x >> np.uint64(27))
    x = x * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _powers(n: int, base: int) -> np.ndarray:
    out = np.full(n, base & _MASK, np.uint64)
    out[0] = 1
    return np.cumprod(out, dtype=np.uint64)


def word_spans(data: np.ndarray, offsets: np.ndarray, in_word: np.ndarray = NOT_SPACE) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start and end of every word, and the index of each text's first word (one more at the end).

    ``in_word`` tells for each byte value whether it belongs to a word.
    """
    if not len(data):
        return np.empty(0, np.int64), np.empty(0, np.int64), np.zeros(len(offsets), np.int64)
    word = in_word[data]
    first, last = word.copy(), word.copy()
    first[1:] &= ~word[:-1]
    last[:-1] &= ~word[1:]
    inner = offsets[1:-1]
    inner = inner[(inner > 0) & (inner < len(data))]
    first[inner] = word[inner]  # a text's first and last byte also end words
    last[inner - 1] = word[inner - 1]
    starts, ends = np.flatnonzero(first), np.flatnonzero(last) + 1
    return starts, ends, np.searchsorted(starts, offsets)


def word_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash per word, worked out in blocks of bounded memory."""
    out = np.empty(len(starts), np.uint64)
    at = 0
    while at < len(starts):
        to = max(at + 1, int(np.searchsorted(ends, starts[at] + BLOCK_BYTES, "right")))
        begin, end = starts[at], ends[to - 1]
        n = int(end - begin) + 1
        sums = np.zeros(n, np.uint64)
        np.cumsum(BYTE_CODES[data[begin:end]] * _powers(n, _BASE)[: n - 1], out=sums[1:])
        back = _powers(n, pow(_BASE, -1, 1 << 64))
        s = starts[at:to] - begin
        out[at:to] = (sums[ends[at:to] - begin] - sums[s]) * back[s]
        at = to
    return mix(out)


def sequence_hashes(words: np.ndarray, n: int) -> np.ndarray:
    """Hash of each ``n`` consecutive words; entry i covers words i to i+n-1."""
    if len(words) < n:
        return np.empty(0, np.uint64)
    base = 0xD1342543DE82EF95
    out, length = None, 0
    part, span = words, 1  # part[i] covers span words from i
    while True:
        if n & span:
            if out is None:
                out, length = part, span
            else:
                m = min(len(out), len(part) - length)
                out = out[:m] + part[length : length + m] * np.uint64(pow(base, length, 1 << 64))
                length += span
        if span * 2 > n:
            break
        m = len(part) - span
        part = part[:m] + part[span : span + m] * np.uint64(pow(base, span, 1 << 64))
        span *= 2
    return mix(out[: len(words) - n + 1] ^ np.uint64(n))


def shingle_sets(data: np.ndarray, offsets: np.ndarray, n: int) -> list[np.ndarray]:
    """Sorted distinct hashes of each text's ``n``-word shingles.

    A text with fewer words has its whole word sequence as one shingle; a text
    without words has none.
    """
    starts, ends, first = word_spans(data, offsets)
    words = word_hashes(data, starts, ends)
    full = sequence_hashes(words, n)
    out = []
    for a, b in zip(first[:-1].tolist(), first[1:].tolist(), strict=True):
        if b - a >= n:
            out.append(np.unique(full[a : b - n + 1]))
        else:
            out.append(sequence_hashes(words[a:b], b - a) if b > a else np.empty(0, np.uint64))
    return out
