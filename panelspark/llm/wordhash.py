"""Hashes of words and word windows, computed with NumPy over whole Arrow batches.

The functions read the UTF-8 bytes of a text column where they lie, without making a Python
string for each word. Equal words have equal hashes in every process.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa

BLOCK_BYTES = 1 << 20
_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 1 << 64)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread each 64-bit value over all bits."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


#: The six ASCII white-space characters separate words.
BLANKS = np.isin(np.arange(256), [9, 10, 11, 12, 13, 32])
#: Everything but ASCII letters, digits and bytes of other alphabets separates words.
PUNCTUATION = np.array([not (chr(i).isalnum() or i > 127) for i in range(128)] + [False] * 128)
EXACT = mix(np.arange(1, 257, dtype=np.uint64))
#: Upper-case ASCII letters count as their lower-case forms.
FOLDED = EXACT[np.array([ord(chr(i).lower()) if i < 128 else i for i in range(256)])]
_powers: dict[int, np.ndarray] = {}


def _power(base: int, n: int) -> np.ndarray:
    """The first ``n`` powers of ``base`` modulo 2**64."""
    have = _powers.get(base)
    if have is None or len(have) < n:
        factors = np.full(max(n, BLOCK_BYTES) + 1, base, np.uint64)
        factors[0] = 1
        have = _powers[base] = np.cumprod(factors, dtype=np.uint64)
    return have[:n]


def text_blocks(column: pa.Array) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """Cut a text column into runs of rows of about a megabyte, so that work arrays stay small.

    Yields the first row, the row after the last, their bytes and the rows' limits in these
    bytes. A null text counts as empty; a longer text forms a block of its own.
    """
    if not len(column):
        return
    column = column.fill_null("") if column.null_count else column
    kind = np.int64 if pa.types.is_large_string(column.type) else np.int32
    _, limits, data = column.buffers()
    limits = np.frombuffer(limits, kind)[column.offset : column.offset + len(column) + 1].astype(np.int64)
    data = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    row = 0
    while row < len(column):
        end = max(row + 1, int(np.searchsorted(limits, limits[row] + BLOCK_BYTES, "right")) - 1)
        yield row, end, data[limits[row] : limits[end]], limits[row : end + 1] - limits[row]
        row = end


class Words:
    """The words of a block: ``hashes``, ``starts`` and ``ends`` in bytes, and ``first``, the
    index of each row's first word with the number of all words at the end."""

    def __init__(self, data: np.ndarray, limits: np.ndarray, breaks: np.ndarray = BLANKS, values: np.ndarray = EXACT):
        inside = ~breaks[data]
        edge = np.zeros(len(data) + 1, bool)
        edge[limits] = True
        before, after = np.ones(len(data), bool), np.ones(len(data), bool)
        before[1:], after[:-1] = ~inside[:-1], ~inside[1:]
        self.starts = np.flatnonzero(inside & (before | edge[:-1]))
        self.ends = np.flatnonzero(inside & (after | edge[1:])) + 1
        self.first = np.searchsorted(self.starts, limits)
        sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(values[data] * _power(_BASE, len(data)), out=sums[1:])
        self.hashes = mix((sums[self.ends] - sums[self.starts]) * _power(_INVERSE, len(data) + 1)[self.starts])

    def rows(self) -> np.ndarray:
        """The row of each word."""
        return np.repeat(np.arange(len(self.first) - 1), np.diff(self.first))

    def inside(self, length: int) -> np.ndarray:
        """Whether the window of ``length`` words from each position lies within one row."""
        end = np.repeat(self.first[1:], np.diff(self.first))
        at = np.arange(max(0, len(self.hashes) - length + 1))
        return at + length <= end[: len(at)]


def join(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Hash of each pair of neighbouring windows, cut to the shorter array."""
    return mix(left[: len(right)] * np.uint64(0xD6E8FEB86659FD93) + right)


def windows(units: np.ndarray, length: int) -> np.ndarray:
    """Hash of the window of ``length`` units from each position, by doubling window lengths."""
    whole, done, span, power = None, 0, 1, units
    while True:
        if length & span:
            whole = power if whole is None else join(whole, power[done:])
            done += span
        span *= 2
        if span > length:
            return whole[: max(0, len(units) - length + 1)]
        power = join(power, power[span // 2 :])


def sliding(pick: Callable, values: np.ndarray, width: int) -> np.ndarray:
    """Least or greatest value (``np.minimum`` or ``np.maximum``) of each ``width`` neighbours."""
    count, span = len(values) - width + 1, 1
    if count <= 0:
        return values[:0]
    while span * 2 <= width:
        values = pick(values[:-span], values[span:])
        span *= 2
    return pick(values[:count], values[width - span : width - span + count])
