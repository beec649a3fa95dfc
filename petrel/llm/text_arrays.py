"""Words, lines and hashes of Arrow string columns as numpy arrays.

The functions read the UTF-8 bytes of a column in place and work on blocks of
rows of a bounded size, so a batch of long texts needs little extra memory.
A single text longer than the bound is a block of its own.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

BLOCK_BYTES = 1 << 18
_BASE = 0x9E3779B97F4A7C15  # odd, so it has an inverse modulo 2**64
_MIX = np.uint64(0xBF58476D1CE4E5B9)


def byte_classes(*members: bytes) -> np.ndarray:
    """A table of 256 classes: 1 for the bytes of the first argument, 2 for those of the second, and so on."""
    table = np.zeros(256, np.uint8)
    for number, values in enumerate(members, 1):
        table[list(values)] = number
    return table


# Letters and digits, with every byte of characters beyond ASCII; then all other printable ASCII.
WORD_BYTES = bytes(b for b in range(256) if b >= 128 or chr(b).isalnum())
SYMBOL_BYTES = bytes(b for b in range(33, 127) if b not in WORD_BYTES)


def _buffers(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Bytes of a column without nulls, and the bounds of its rows in them."""
    _, offsets, data = column.buffers()
    bounds = np.frombuffer(offsets, np.int64, len(column) + 1, column.offset * 8)
    return np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8), bounds


def blocks(column: pa.Array, rows: int = 1 << 16, lower: bool = True) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """(first row, end row, bytes, row bounds within them) for consecutive rows; null texts are empty.

    Texts are in lower case unless ``lower`` is false.  A block has at most
    ``BLOCK_BYTES`` bytes, or one row, and at most ``rows`` rows; no more than that
    is copied at a time.
    """
    if not len(column):
        return
    width = np.dtype(np.int64 if pa.types.is_large_string(column.type) else np.int32)
    ends = np.frombuffer(column.buffers()[1], width, len(column) + 1, column.offset * width.itemsize)
    row = 0
    while row < len(column):
        end = min(row + rows, max(row + 1, int(np.searchsorted(ends, int(ends[row]) + BLOCK_BYTES, side="right")) - 1), len(column))
        part = column.slice(row, end - row).cast(pa.large_string()).fill_null("")
        data, bounds = _buffers(pc.utf8_lower(part) if lower else part)
        yield row, end, data[bounds[0]:bounds[-1]], bounds - bounds[0]
        row = end


def runs(data: np.ndarray, bounds: np.ndarray, classes: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start and end of every longest run of bytes of one class within a row, and where each row's runs begin.

    ``classes`` has the class of each byte value; bytes of class 0 are in no run.
    """
    kinds = classes[data]
    begins, ends = kinds != 0, kinds != 0
    changes = kinds[1:] != kinds[:-1]
    inside = begins.copy()
    begins[1:] &= changes
    ends[:-1] &= changes
    filled = np.flatnonzero(np.diff(bounds))
    first, last = bounds[filled], bounds[filled + 1] - 1
    begins[first] = inside[first]
    ends[last] = inside[last]
    starts = np.flatnonzero(begins)
    return starts, np.flatnonzero(ends) + 1, np.searchsorted(starts, bounds)


@lru_cache(maxsize=1)
def _powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    def table(base: int) -> np.ndarray:
        steps = np.full(size, base, np.uint64)
        steps[:1] = 1
        return np.multiply.accumulate(steps)

    return table(_BASE), table(pow(_BASE, -1, 1 << 64))


def mixed(values: np.ndarray) -> np.ndarray:
    """Unsigned 64-bit values with their bits spread evenly."""
    values = values ^ (values >> np.uint64(30))
    values = values * _MIX
    return values ^ (values >> np.uint64(31))


def span_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of the bytes in each span, equal for equal bytes anywhere."""
    if not len(starts):
        return np.zeros(0, np.uint64)
    size = 1 << max(BLOCK_BYTES.bit_length(), int(len(data)).bit_length())
    up, down = _powers(size)
    total = np.zeros(len(data) + 1, np.uint64)
    np.cumsum((data.astype(np.uint64) + np.uint64(1)) * up[:len(data)], out=total[1:])
    return mixed((total[ends] - total[starts]) * down[starts])


def chained(hashes: np.ndarray, row_starts: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of every ``width`` consecutive items within a row, and where each row's begin.

    A row with items, but fewer than ``width``, has one: all of its items.
    """
    n = len(hashes)
    counts = np.diff(row_starts)
    out = hashes.copy()
    for k in range(1, min(width, n)):
        out[:n - k] = mixed(out[:n - k] * np.uint64(_BASE) + hashes[k:])
    windows = np.where(counts >= width, counts - width + 1, np.minimum(counts, 1))
    starts = np.concatenate([[0], np.cumsum(windows)])
    keep = np.repeat(row_starts[:-1] - starts[:-1], windows) + np.arange(starts[-1])
    for row in np.flatnonzero((counts > 0) & (counts < width)):
        value = hashes[row_starts[row]:row_starts[row] + 1]
        for item in hashes[row_starts[row] + 1:row_starts[row + 1]]:
            value = mixed(value * np.uint64(_BASE) + item)
        out[row_starts[row]] = value[0]
    return out[keep], starts
