"""Words of whole texts as arrays of 64-bit hashes.

A word is a run of bytes other than space and \\t \\n \\v \\f \\r. Texts are read from an Arrow
column's own buffer, and every step is a numpy operation over a block of bytes, so the cost
per word does not include a Python object.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Stands for a NULL id.
NO_ID = -(1 << 63)
_BLOCK = 1 << 20
#: Bytes that separate words.
_SPACE = np.zeros(256, bool)
_SPACE[[9, 10, 11, 12, 13, 32]] = True
_BASE = 0x9E3779B97F4A7C15


def mix(x: np.ndarray) -> np.ndarray:
    """A one-to-one scrambling of 64-bit numbers; every output bit depends on every input bit."""
    x = x.astype(np.uint64, copy=True)
    x ^= x >> np.uint64(30)
    x *= np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


_BYTE = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(_BASE))
_LOWER = _BYTE.copy()
_LOWER[65:91] = _BYTE[97:123]


class _Powers:
    """Powers of the hash base and of its inverse, grown to the longest block seen."""

    up = np.ones(1, np.uint64)
    down = np.ones(1, np.uint64)

    @classmethod
    def upto(cls, n: int) -> tuple[np.ndarray, np.ndarray]:
        if len(cls.up) < n:
            for name, base in (("up", _BASE), ("down", pow(_BASE, -1, 1 << 64))):
                steps = np.full(n, base, np.uint64)
                steps[0] = 1
                setattr(cls, name, np.cumprod(steps, dtype=np.uint64))
        return cls.up, cls.down


@dataclass
class Texts:
    """Some rows of a batch: their ids, the bytes of all texts and where each text starts."""

    ids: np.ndarray
    data: np.ndarray
    offsets: np.ndarray


def text_buffer(column: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of all texts in a row, and the offsets between them; NULL is empty."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = column.cast(pa.large_string())
    if column.null_count:
        column = pc.fill_null(column, "")
    offsets = np.frombuffer(column.buffers()[1], np.int64, len(column) + 1, column.offset * 8)
    data = column.buffers()[2]
    data = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    return data[offsets[0] : offsets[-1]], offsets - offsets[0]


def text_slices(batch: pa.RecordBatch, most: int = 1 << 20) -> Iterator[Texts]:
    """The rows of a batch of (id, text), in slices of about ``most`` bytes of text.

    A longer text is a slice by itself. NULL ids become the smallest 64-bit number.
    """
    if not batch.num_rows:
        return
    ids = pc.fill_null(batch.column(0), NO_ID).to_numpy(zero_copy_only=False)
    data, offsets = text_buffer(batch.column(1))
    row = 0
    while row < len(ids):
        end = max(row + 1, int(np.searchsorted(offsets, offsets[row] + most, "right")) - 1)
        yield Texts(ids[row:end], data[offsets[row] : offsets[end]], offsets[row : end + 1] - offsets[row])
        row = end
    # Workers live on for later stages, and Arrow keeps what earlier batches took.
    pa.default_memory_pool().release_unused()


def _blocks(data: np.ndarray, offsets: np.ndarray) -> Iterator[tuple[int, int]]:
    """Ranges of bytes that no word crosses."""
    at = 0
    while at < len(data):
        end = at + _BLOCK
        while end < len(data):
            gap = np.flatnonzero(_SPACE[data[end : end + 4096]])
            text_end = int(offsets[np.searchsorted(offsets, end)])
            if len(gap) or text_end < end + 4096:
                end = min(text_end, end + int(gap[0]) if len(gap) else text_end)
                break
            end += 4096
        yield at, min(end, len(data))
        at = end


def word_hashes(data: np.ndarray, offsets: np.ndarray, lower: bool) -> tuple[np.ndarray, np.ndarray]:
    """A hash for every word in order, and for each text the position of its first word.

    The second array has one more entry, the number of words. ``lower`` reads A-Z as a-z.
    """
    table = _LOWER if lower else _BYTE
    hashes, places = [np.zeros(0, np.uint64)], [np.zeros(0, np.int64)]
    for lo, hi in _blocks(data, offsets):
        block = data[lo:hi]
        inside = ~_SPACE[block]
        edges = offsets[np.searchsorted(offsets, lo) : np.searchsorted(offsets, hi)] - lo
        first = inside.copy()
        first[1:] &= ~inside[:-1]
        first[edges] = inside[edges]
        last = inside.copy()
        last[:-1] &= ~inside[1:]
        edges = edges[edges > 0]
        last[edges - 1] = inside[edges - 1]
        start, end = np.flatnonzero(first), np.flatnonzero(last) + 1
        up, down = _Powers.upto(len(block) + 1)
        sums = np.zeros(len(block) + 1, np.uint64)
        np.cumsum(table[block] * up[: len(block)], out=sums[1:])
        hashes.append(mix((sums[end] - sums[start]) * down[start]))
        places.append(start + lo)
    return np.concatenate(hashes), np.searchsorted(np.concatenate(places), offsets)


def window_hashes(words: np.ndarray, bounds: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """A hash for each run of ``width`` words inside one text, and the run's first word."""
    n = len(words) - width + 1
    if n <= 0:
        return np.zeros(0, np.uint64), np.zeros(0, np.int64)
    ends = np.repeat(bounds[1:], np.diff(bounds))[:n]
    start = np.flatnonzero(np.arange(n) + width <= ends)
    total = np.zeros(len(start), np.uint64)
    for k in range(width):
        total *= np.uint64(_BASE)
        total += words[start + k]
    return mix(total), start
