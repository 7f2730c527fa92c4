"""Vectorised word handling for whole batches of texts.

A word is a run of characters other than space and the controls tab to carriage return.
These separators are single bytes in UTF-8, so words are found on the raw bytes of an
Arrow string column, many documents at a time, without creating a Python string per word.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

SEPARATORS = b" \t\n\x0b\x0c\r"
#: The same definition as a regular expression for Java and Python.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"
#: Texts are handled in slices of about this many bytes, which bounds a worker's memory.
SLICE_BYTES = 1 << 19

_IS_SPACE = np.zeros(256, bool)
_IS_SPACE[list(SEPARATORS)] = True
_BASE = np.uint64(0x9E3779B97F4A7C15)
_BASE_INVERSE = np.uint64(pow(int(_BASE), -1, 1 << 64))


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit integers so that every output bit depends on every input bit."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def constants(n: int, seed: int) -> np.ndarray:
    """``n`` fixed pseudo-random odd 64-bit integers."""
    return mix(np.arange(1, n + 1, dtype=np.uint64) * _BASE + np.uint64(seed)) | np.uint64(1)


_BYTE_EXACT = constants(256, 11)
_BYTE_ALL = _BYTE_EXACT.copy()
_BYTE_EXACT[list(SEPARATORS)] = 0
_BYTE_LOWER = _BYTE_EXACT.copy()
_BYTE_LOWER[65:91] = _BYTE_EXACT[97:123]
_powers: dict[int, np.ndarray] = {}


def _power(base: np.uint64, n: int) -> np.ndarray:
    """base**0 .. base**(n-1) modulo 2**64; grown when a longer slice comes."""
    known = _powers.get(int(base))
    if known is None or len(known) < n:
        known = np.full(max(n, SLICE_BYTES + (SLICE_BYTES >> 2)), base, np.uint64)
        known[0] = 1
        _powers[int(base)] = known = np.multiply.accumulate(known)
    return known[:n]


def string_hashes(strings: pa.Array) -> np.ndarray:
    """A 64-bit hash of each string of a column without NULLs (0 for empty strings)."""
    _, offsets, values = strings.cast(pa.large_binary()).buffers()
    bounds = np.frombuffer(offsets, np.int64)[strings.offset:strings.offset + len(strings) + 1]
    out = np.zeros(len(strings), np.uint64)
    full = np.flatnonzero(bounds[1:] > bounds[:-1])
    if len(full):
        data = np.frombuffer(values, np.uint8)[bounds[0]:bounds[-1]]
        starts = bounds[full] - bounds[0]
        value = _BYTE_ALL[data] * _power(_BASE, len(data))
        out[full] = mix(np.add.reduceat(value, starts) * _power(_BASE_INVERSE, len(data))[starts])
    return out


class Texts:
    """The bytes of consecutive texts and where each text begins and ends."""

    def __init__(self, data: np.ndarray, bounds: np.ndarray):
        self.data, self.bounds = data, bounds

    def __len__(self) -> int:
        return len(self.bounds) - 1

    def per_text(self, flags: np.ndarray) -> np.ndarray:
        """How many bytes of each text are flagged."""
        total = np.concatenate([[0], np.cumsum(flags, dtype=np.int64)])
        return total[self.bounds[1:]] - total[self.bounds[:-1]]


class Words:
    """Word positions and 64-bit word hashes of some texts.

    ``first[i]:first[i + 1]`` are the words of text ``i``.
    """

    def __init__(self, texts: Texts, lower: bool):
        data, bounds = texts.data, texts.bounds
        space = _IS_SPACE[data]
        before = np.ones(len(data) + 1, bool)
        before[1:] = space
        before[bounds] = True
        self.starts = np.flatnonzero(before[:-1] & ~space)
        self.first = np.searchsorted(self.starts, bounds)
        if len(self.starts):
            value = (_BYTE_LOWER if lower else _BYTE_EXACT)[data] * _power(_BASE, len(data))
            total = np.add.reduceat(value, self.starts) * _power(_BASE_INVERSE, len(data))[self.starts]
            self.hashes = mix(total)
        else:
            self.hashes = np.zeros(0, np.uint64)

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.first)

    def windows(self, width: int) -> tuple[np.ndarray, np.ndarray]:
        """Hash of every run of ``width`` words inside one text, and its first word's index."""
        n = len(self.hashes) - width + 1
        if n <= 0:
            return np.zeros(0, np.uint64), np.zeros(0, np.int64)
        total = np.zeros(n, np.uint64)
        for k, factor in enumerate(constants(width, 29)):
            total += self.hashes[k:k + n] * factor
        inside = np.ones(len(self.hashes), bool)
        for k in range(1, width):
            at = self.first[1:] - k
            inside[at[at >= np.maximum(self.first[:-1], 0)]] = False
        at = np.flatnonzero(inside[:n])
        return mix(total[at]), at


def slices(column: pa.Array | pa.ChunkedArray, size: int = SLICE_BYTES) -> Iterator[tuple[int, int, Texts]]:
    """(first row, last row + 1, texts) for slices of a string column; NULL counts as empty."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = column.cast(pa.large_binary())
    if column.null_count:
        column = column.fill_null(b"")
    if not len(column):
        return
    _, offsets, values = column.buffers()
    bounds = np.frombuffer(offsets, np.int64)[column.offset:column.offset + len(column) + 1]
    data = np.frombuffer(values, np.uint8) if values else np.zeros(0, np.uint8)
    row = 0
    while row < len(column):
        end = int(np.searchsorted(bounds, bounds[row] + size, "right")) - 1
        end = min(max(end, row + 1), len(column))
        yield row, end, Texts(data[bounds[row]:bounds[end]], bounds[row:end + 1] - bounds[row])
        row = end
