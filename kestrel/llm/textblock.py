"""Vectorised scans over the raw UTF-8 bytes of an Arrow text column.

A :class:`TextBlock` holds the bytes of some consecutive documents and prefix
sums of a polynomial hash, so the hash of any byte range (a word, a line, a
shingle window) costs two lookups.  Hashes are 64 bits wide and depend on the
content alone, never on where it lies.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa

_BASE = 0x9E3779B97F4A7C15 | 1
_MASK = (1 << 64) - 1
_BLOCK_BYTES = 1 << 18

SPACE = np.zeros(256, bool)
SPACE[[0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D]] = True
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_CODE = np.random.default_rng(20240229).integers(1, 2**63, 256, dtype=np.uint64) | np.uint64(1)

_powers: dict[str, np.ndarray] = {}


def mix(h: np.ndarray) -> np.ndarray:
    """Spread the entropy of 64-bit values over all their bits."""
    h = h ^ (h >> np.uint64(33))
    h = h * np.uint64(0xFF51AFD7ED558CCD)
    h = h ^ (h >> np.uint64(33))
    h = h * np.uint64(0xC4CEB9FE1A85EC53)
    return h ^ (h >> np.uint64(33))


def _power(kind: str, base: int, n: int) -> np.ndarray:
    """``base ** 0 .. base ** n`` modulo 2**64."""
    have = _powers.get(kind)
    if have is None or len(have) <= n:
        steps = np.full(max(n, _BLOCK_BYTES) + 1, base, np.uint64)
        steps[0] = 1
        have = _powers[kind] = np.multiply.accumulate(steps)
    return have


class TextBlock:
    """Bytes of consecutive documents; ``bounds[i]:bounds[i + 1]`` is document i."""

    def __init__(self, data: np.ndarray, bounds: np.ndarray, first_row: int, lower: bool):
        self.data = _LOWER[data] if lower else data
        self.bounds = bounds
        self.first_row = first_row
        n = len(data)
        self._prefix = np.zeros(n + 1, np.uint64)
        np.cumsum(_CODE[self.data] * _power("up", _BASE, n)[:n], out=self._prefix[1:])

    def raw_hash(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        inverse = _power("down", pow(_BASE, -1, 1 << 64), len(self.data))
        return (self._prefix[end] - self._prefix[start]) * inverse[start]

    def hash(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        """64-bit hashes of the byte ranges ``start[i]:end[i]``."""
        return mix(self.raw_hash(start, end) + (end - start).astype(np.uint64) * np.uint64(0xD6E8FEB86659FD93))

    def words(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Starts and ends of all words (runs without ASCII white space), and
        the positions in these arrays where each document's words begin."""
        gap = SPACE[self.data]
        opens = np.ones(len(gap), bool)
        opens[1:] = gap[:-1]
        cuts = self.bounds[:-1][self.bounds[:-1] < len(gap)]
        opens[cuts] = True
        closes = np.ones(len(gap), bool)
        closes[:-1] = gap[1:]
        closes[self.bounds[1:][self.bounds[1:] > 0] - 1] = True
        starts = np.flatnonzero(opens & ~gap)
        ends = np.flatnonzero(closes & ~gap) + 1
        return starts, ends, np.searchsorted(starts, self.bounds)


def text_blocks(column: pa.Array | pa.ChunkedArray, lower: bool = False, size: int = _BLOCK_BYTES):
    """Cut a text column into blocks of about ``size`` bytes (a longer document is
    a block of its own).  Nulls count as empty texts."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = column.fill_null("")
    wide = pa.types.is_large_string(column.type)
    offsets = np.frombuffer(column.buffers()[1], np.int64 if wide else np.int32)
    offsets = offsets[column.offset : column.offset + len(column) + 1].astype(np.int64)
    raw = column.buffers()[2]
    data = np.frombuffer(raw, np.uint8) if raw is not None and raw.size else np.zeros(0, np.uint8)
    row = 0
    while row < len(column):
        stop = max(row + 1, int(np.searchsorted(offsets, offsets[row] + size, "right")) - 1)
        bounds = offsets[row : stop + 1]
        yield TextBlock(data[bounds[0] : bounds[-1]], bounds - bounds[0], row, lower)
        row = stop


def per_document(values: np.ndarray, edges: np.ndarray) -> np.ndarray:
    """Sum ``values`` between consecutive ``edges``, 0 for empty ranges."""
    total = np.zeros(len(values) + 1, np.int64)
    np.cumsum(values, out=total[1:])
    return total[edges[1:]] - total[edges[:-1]]
