"""Vectorised words of Arrow string columns.

A column of texts is one UTF-8 buffer, so words are found and hashed with a few
NumPy passes over bytes instead of a Python loop over words. Hashes are 64-bit
polynomials over the bytes of a word (the same on every machine), mixed so that
their high bits can deal rows out to buckets.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

U = np.uint64
_BYTE_BASE = U(0x9E3779B97F4A7C15)
_WORD_BASE = U(0xD6E8FEB86659FD93)
#: Bytes of text that are held as 64-bit numbers at a time.
SLICE_BYTES = 1 << 20


def separators(chars: str) -> np.ndarray:
    """Table of 256 flags: True for bytes that belong to a word, given the separating ASCII characters."""
    table = np.ones(256, bool)
    table[[ord(c) for c in chars]] = False
    return table


#: Words are runs of anything but space and the ASCII controls tab to carriage return.
SPACED = separators(" \t\n\v\f\r")
#: Words are runs of digits, ASCII letters and every character beyond ASCII.
ALPHANUMERIC = separators("".join(chr(c) for c in range(128) if not chr(c).isalnum()))
#: Bytes with A-Z lowered.
LOWER = np.array([c + 32 if 65 <= c <= 90 else c for c in range(256)], np.uint8)


def _inverse(base: np.uint64) -> np.uint64:
    return U(pow(int(base), -1, 1 << 64))


_powers: dict[int, np.ndarray] = {}


def _power(base: np.uint64, n: int) -> np.ndarray:
    """base^0 .. base^(n-1) modulo 2^64, kept for later calls."""
    have = _powers.get(int(base))
    if have is None or len(have) < n:
        steps = np.full(max(n, 1 << 18), base, U)
        steps[0] = 1
        have = _powers[int(base)] = np.cumprod(steps, dtype=U)
    return have[:n]


def mixed(h: np.ndarray) -> np.ndarray:
    """A bijection of 64-bit numbers that spreads every input bit over all output bits."""
    h = (h ^ (h >> U(30))) * U(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> U(27))) * U(0x94D049BB133111EB)
    return h ^ (h >> U(31))


def span_hashes(values: np.ndarray, base: np.uint64, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Polynomial hash of values[start:end] for each pair, from one running sum."""
    sums = np.zeros(len(values) + 1, U)
    np.cumsum(values * _power(base, len(values)), dtype=U, out=sums[1:])
    return mixed((sums[ends] - sums[starts]) * _power(_inverse(base), len(values) + 1)[starts])


def text_buffer(column: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """(bytes, offsets) of a string column; null texts are empty."""
    if isinstance(column, pa.ChunkedArray):
        column = pa.concat_arrays(column.chunks) if column.num_chunks else pa.array([], column.type)
    column = pc.fill_null(column.cast(pa.large_string()), "")
    _, offsets, data = column.buffers()
    at = np.frombuffer(offsets, np.int64)[column.offset:column.offset + len(column) + 1] if len(column) else np.zeros(1, np.int64)
    return (np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)), at


def _slices(offsets: np.ndarray) -> Iterator[tuple[int, int]]:
    """Ranges of texts of about SLICE_BYTES each; a longer text has a range of its own."""
    lo = 0
    while lo < len(offsets) - 1:
        hi = max(lo + 1, int(np.searchsorted(offsets, offsets[lo] + SLICE_BYTES, "right")) - 1)
        yield lo, hi
        lo = hi


class Words:
    """Words of a batch of texts: ``text`` (index of its text), ``start`` and ``end`` (bytes in ``data``), ``key``."""

    def __init__(self, column: pa.Array | pa.ChunkedArray, inside: np.ndarray, lower: bool = False):
        self.data, self.offsets = text_buffer(column)
        starts, ends, keys = [], [], []
        for lo, hi in _slices(self.offsets):
            at, to = self.offsets[lo], self.offsets[hi]
            part = self.data[at:to]
            if not len(part):
                continue
            word = inside[part]
            edge = np.zeros(len(part) + 1, bool)  # a text's first byte starts a word of its own
            edge[self.offsets[lo:hi + 1] - at] = True
            first = word.copy()
            first[1:] &= ~word[:-1] | edge[1:-1]
            last = word.copy()
            last[:-1] &= ~word[1:] | edge[1:-1]
            s, e = np.flatnonzero(first), np.flatnonzero(last) + 1
            keys.append(span_hashes((LOWER[part] if lower else part).astype(U) + U(1), _BYTE_BASE, s, e))
            starts.append(s + at)
            ends.append(e + at)
        joined = lambda parts, kind: np.concatenate(parts) if parts else np.zeros(0, kind)
        self.start, self.end, self.key = joined(starts, np.int64), joined(ends, np.int64), joined(keys, U)
        #: Position of each text's first word; one more entry for the end.
        self.first = np.searchsorted(self.start, self.offsets)
        self.counts = np.diff(self.first)
        self.text = np.repeat(np.arange(len(self.counts)), self.counts)

    def windows(self, n: int) -> tuple[np.ndarray, np.ndarray]:
        """(start word, hash) of every run of ``n`` words that lies within one text."""
        if len(self.key) < n:
            return np.zeros(0, np.int64), np.zeros(0, U)
        at = np.flatnonzero(self.text[:len(self.key) - n + 1] == self.text[n - 1:])
        return at, span_hashes(self.key, _WORD_BASE, at, at + n)


def covered(starts: np.ndarray, n: int, size: int) -> np.ndarray:
    """Flags of ``size`` positions inside any of the runs of ``n`` positions that begin at ``starts``."""
    edges = np.zeros(size + 1, np.int64)
    np.add.at(edges, starts, 1)
    np.add.at(edges, np.minimum(starts + n, size), -1)
    return np.cumsum(edges[:-1]) > 0


def bucket_of(keys: np.ndarray, buckets: int) -> np.ndarray:
    """Bucket of each hash; sorted hashes have ascending buckets."""
    return ((keys >> U(32)) * U(buckets) >> U(32)).astype(np.int32)


def text_slices(batch: pa.RecordBatch, column: str, max_bytes: int) -> Iterator[pa.RecordBatch]:
    """Consecutive slices of a batch with about ``max_bytes`` of text each, one row at least."""
    _, at = text_buffer(batch.column(column))
    lo = 0
    while lo < batch.num_rows:
        hi = max(lo + 1, int(np.searchsorted(at, at[lo] + max_bytes, "right")) - 1)
        yield batch.slice(lo, hi - lo)
        lo = hi
