"""Words of many texts at once, hashed as whole numpy arrays.

Texts reach Python as Arrow string columns.  Their bytes already lie in one flat buffer, so words are found
and hashed with a few array operations per block of texts; no Python string is made for a word.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

#: Bytes of text handled at once; a single longer text is handled alone.
BLOCK_BYTES = 1 << 19

_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 1 << 64)


def mix(values: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that every bit of the result depends on every bit of the input."""
    v = values.astype(np.uint64)
    v ^= v >> np.uint64(30)
    v *= np.uint64(0xBF58476D1CE4E5B9)
    v ^= v >> np.uint64(27)
    v *= np.uint64(0x94D049BB133111EB)
    v ^= v >> np.uint64(31)
    return v


_SEPARATORS = np.zeros(256, dtype=bool)
_SEPARATORS[[0x20, *range(0x09, 0x0E)]] = True
_LETTERS = mix(np.arange(1, 257, dtype=np.uint64))
_FOLDED = _LETTERS.copy()
_FOLDED[ord("A"):ord("Z") + 1] = _LETTERS[ord("a"):ord("z") + 1]

_powers = np.ones(1, dtype=np.uint64)
_inverses = np.ones(1, dtype=np.uint64)


def _power_tables(size: int) -> tuple[np.ndarray, np.ndarray]:
    global _powers, _inverses
    if size > BLOCK_BYTES + 1:
        return _power_run(_BASE, size), _power_run(_INVERSE, size)
    if len(_powers) < size:
        _powers, _inverses = _power_run(_BASE, BLOCK_BYTES + 1), _power_run(_INVERSE, BLOCK_BYTES + 1)
    return _powers[:size], _inverses[:size]


def _power_run(base: int, size: int) -> np.ndarray:
    run = np.full(size, base, dtype=np.uint64)
    run[0] = 1
    return np.multiply.accumulate(run)


def blocks(column: pa.Array, limit: int = BLOCK_BYTES) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """Cut a string column into blocks of whole texts: first row, end row, bytes, and where each text begins
    and ends within them.  The column must hold no nulls."""
    column = column.cast(pa.large_string())
    _, offsets, data = column.buffers()
    bounds = np.frombuffer(offsets, dtype=np.int64)[column.offset:column.offset + len(column) + 1]
    flat = np.frombuffer(data, dtype=np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    first = 0
    while first < len(column):
        end = max(first + 1, int(np.searchsorted(bounds, bounds[first] + limit, side="right")) - 1)
        yield first, end, flat[bounds[first]:bounds[end]], bounds[first:end + 1] - bounds[first]
        first = end


class Block:
    """The bytes of a block of texts, prepared so that any stretch of them is hashed in constant time.

    With ``fold_case``, A-Z count as a-z.
    """

    def __init__(self, data: np.ndarray, bounds: np.ndarray, fold_case: bool = True):
        self.data, self.bounds = data, bounds
        powers, self._inverses = _power_tables(len(data) + 1)
        self._sums = np.zeros(len(data) + 1, dtype=np.uint64)
        np.cumsum((_FOLDED if fold_case else _LETTERS)[data] * powers[:-1], out=self._sums[1:])

    def hashes(self, first: np.ndarray, end: np.ndarray) -> np.ndarray:
        """64-bit hashes of the stretches from ``first`` to ``end``."""
        return mix((self._sums[end] - self._sums[first]) * self._inverses[first])

    def words(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Words are runs without ASCII white space: each one's first byte and end, and where each text's
        words begin and end among them."""
        if not len(self.data):
            nothing = np.zeros(0, dtype=np.int64)
            return nothing, nothing, np.zeros(len(self.bounds), dtype=np.int64)
        inside = ~_SEPARATORS[self.data]
        begins, ends = inside.copy(), inside.copy()
        begins[1:] &= ~inside[:-1]
        ends[:-1] &= ~inside[1:]
        full = self.bounds[:-1] < self.bounds[1:]
        heads, tails = self.bounds[:-1][full], self.bounds[1:][full] - 1
        begins[heads] = inside[heads]
        ends[tails] = inside[tails]
        first, end = np.flatnonzero(begins), np.flatnonzero(ends) + 1
        return first, end, np.searchsorted(first, self.bounds)


def runs(hashes: np.ndarray, length: int, gap: int = 1) -> np.ndarray:
    """Hash every run of ``length`` words that lie ``gap`` places apart; position i stands for the run from word i."""
    count = len(hashes) - (length - 1) * gap
    if count <= 0:
        return np.zeros(0, dtype=np.uint64)
    total = hashes[:count].copy()
    for k in range(1, length):
        total *= np.uint64(_BASE)
        total += hashes[k * gap:count + k * gap]
    return mix(total)
