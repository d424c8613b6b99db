"""Whole batches of texts as NumPy arrays: bytes, words and word hashes without a Python loop per word.

An Arrow string column already holds all its texts in one UTF-8 buffer with
offsets; the functions here look at that buffer directly.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

# Odd multiplier of the polynomial word hash and the two multipliers of the
# 64-bit finalizer (the published splitmix64 constants).
BASE = np.uint64(0x9E3779B97F4A7C15)
MIX_1 = np.uint64(0xBF58476D1CE4E5B9)
MIX_2 = np.uint64(0x94D049BB133111EB)

# Bytes of text handled at once; a longer text is handled alone.
SLICE_BYTES = 1 << 20

LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32

# A word of letters and digits: ASCII letters and digits, and every byte of a non-ASCII character.
WORD_BYTE = np.zeros(256, dtype=bool)
WORD_BYTE[48:58] = WORD_BYTE[65:91] = WORD_BYTE[97:123] = WORD_BYTE[128:] = True

# A token between white space (space and the control characters 9 to 13).
TOKEN_BYTE = np.ones(256, dtype=bool)
TOKEN_BYTE[32] = False
TOKEN_BYTE[9:14] = False

_powers = np.ones(1, dtype=np.uint64)


def powers(n: int) -> np.ndarray:
    """The first ``n`` powers of the hash base, kept between calls up to a few slices' length."""
    global _powers
    if n <= len(_powers):
        return _powers[:n]
    steps = np.full(n, BASE, dtype=np.uint64)
    steps[0] = 1
    table = np.multiply.accumulate(steps)
    if n <= 4 * SLICE_BYTES:
        _powers = table
    return table


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that every output bit depends on every input bit."""
    x = x ^ (x >> np.uint64(30))
    x *= MIX_1
    x ^= x >> np.uint64(27)
    x *= MIX_2
    x ^= x >> np.uint64(31)
    return x


def text_buffers(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Offsets (one more than rows) and the shared UTF-8 bytes of a string column; nulls count as empty."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    if column.null_count:
        column = column.fill_null("")
    wide = pa.types.is_large_string(column.type) or pa.types.is_large_binary(column.type)
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, dtype=np.int64 if wide else np.int32)[column.offset:column.offset + len(column) + 1]
    raw = np.frombuffer(data, dtype=np.uint8) if data is not None else np.zeros(0, dtype=np.uint8)
    return offsets.astype(np.int64), raw


def slices(column: pa.Array, limit: int = SLICE_BYTES) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """Cut a string column into runs of whole texts of about ``limit`` bytes.

    Yields (first row, last row + 1, offsets from 0, bytes).
    """
    offsets, raw = text_buffers(column)
    first, rows = 0, len(offsets) - 1
    while first < rows:
        last = int(np.searchsorted(offsets, offsets[first] + limit, side="right")) - 1
        last = min(max(last, first + 1), rows)
        yield first, last, offsets[first:last + 1] - offsets[first], raw[offsets[first]:offsets[last]]
        first = last


class Words:
    """The words of a run of texts: where each starts and ends, its text and its 64-bit hash."""

    def __init__(self, offsets: np.ndarray, raw: np.ndarray, word_byte: np.ndarray = WORD_BYTE):
        self.data = LOWER[raw]
        n = len(raw)
        inside = np.zeros(n + 1, dtype=bool)
        inside[:n] = word_byte[raw]
        opens = inside.copy()
        opens[1:] &= ~inside[:-1]
        # a text starts a word of its own even when the text before it ends in one
        heads = offsets[:-1]
        opens[heads] = inside[heads]
        closes = inside.copy()
        closes[:n] &= ~inside[1:]
        tails = offsets[1:][offsets[1:] > 0] - 1
        closes[tails] = inside[tails]
        self.starts = np.flatnonzero(opens)
        self.ends = np.flatnonzero(closes) + 1
        # of each text: its first word and the one after its last
        self.bounds = np.searchsorted(self.starts, offsets)
        self.text_of = np.repeat(np.arange(len(offsets) - 1), np.diff(self.bounds))
        self._hashes = None

    def __len__(self) -> int:
        return len(self.starts)

    @property
    def hashes(self) -> np.ndarray:
        if self._hashes is None:
            self._hashes = span_hashes(self.data, self.starts, self.ends)
        return self._hashes

    def text(self, word: int) -> bytes:
        return self.data[self.starts[word]:self.ends[word]].tobytes()


def span_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """64-bit hash of each span's bytes, equal for equal bytes wherever they stand."""
    n = len(data)
    if not len(starts):
        return np.zeros(0, dtype=np.uint64)
    table = powers(n + 1)
    sums = np.zeros(n + 1, dtype=np.uint64)
    np.cumsum((data.astype(np.uint64) + np.uint64(1)) * table[:n], out=sums[1:])
    # multiplying by the power that remains brings every span to the same exponent
    shifted = (sums[ends] - sums[starts]) * table[n - starts]
    return mix(shifted * inverse_power(n) + (ends - starts).astype(np.uint64))


def window_hashes(data: np.ndarray, size: int) -> np.ndarray:
    """64-bit hash of every run of ``size`` bytes; entry i starts at byte i."""
    n = len(data)
    table = powers(n + 1)
    sums = np.zeros(n + 1, dtype=np.uint64)
    np.cumsum((data.astype(np.uint64) + np.uint64(1)) * table[:n], out=sums[1:])
    return mix((sums[size:] - sums[:n - size + 1]) * table[size:][::-1] * inverse_power(n))


def inverse_power(n: int) -> np.uint64:
    """The inverse of the ``n``-th power of the hash base modulo 2^64."""
    return np.uint64(pow(pow(int(BASE), n, 1 << 64), -1, 1 << 64))


def shingle_hashes(hashes: np.ndarray, size: int) -> np.ndarray:
    """Hash of every run of ``size`` consecutive words; entry i starts at word i."""
    count = max(0, len(hashes) - size + 1)
    out = np.zeros(count, dtype=np.uint64)
    for i in range(size):
        out = out * BASE + hashes[i:i + count]
    return mix(out)
