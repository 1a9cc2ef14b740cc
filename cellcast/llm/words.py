"""Words of whole texts as NumPy arrays, without a Python loop over words.

An Arrow string column is one buffer of UTF-8 bytes.  Word bounds are found
by looking up each byte in a table, and every word gets a 64-bit hash from
differences of one running sum, so the cost is a few nanoseconds per byte.
Texts are handled in slices of bounded size, whatever an Arrow batch holds.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from cellcast.executors import ship_by_value

ship_by_value(__name__)

#: Bytes of text handled at once; a longer text forms a slice of its own.
SLICE_BYTES = 1 << 20

_BASE = 0x9E3779B97F4A7C15
_MASK = (1 << 64) - 1


class Words(NamedTuple):
    """Words of some texts: row of the text, byte bounds within the slice, hash."""

    row: np.ndarray
    start: np.ndarray
    end: np.ndarray
    hash: np.ndarray


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of unsigned 64-bit values (a bijection)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def byte_table(separators: bytes) -> np.ndarray:
    """True for every byte that belongs to a word."""
    table = np.ones(256, dtype=bool)
    table[list(separators)] = False
    return table


#: Words are runs of anything but a blank, tab, line feed, vertical tab, form feed or return.
SPACED = byte_table(b" \t\n\x0b\x0c\r")
LINES = byte_table(b"\n")
#: Words are runs of ASCII letters and digits and of all other scripts' characters.
LETTERS = byte_table(bytes(b for b in range(128) if not chr(b).isalnum()))

_CODES = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(_BASE))
_FOLDED = _CODES.copy()
_FOLDED[65:91] = _CODES[97:123]


class _Powers:
    """Powers of an odd base and of its inverse modulo 2**64, as far as needed."""

    up = np.ones(1, dtype=np.uint64)
    down = np.ones(1, dtype=np.uint64)

    @classmethod
    def upto(cls, n: int) -> tuple[np.ndarray, np.ndarray]:
        if len(cls.up) < n:
            size = max(n, SLICE_BYTES + 1)
            cls.up = _running_product(_BASE, size)
            cls.down = _running_product(pow(_BASE, -1, 1 << 64), size)
        return cls.up, cls.down


def _running_product(base: int, size: int) -> np.ndarray:
    out = np.full(size, base, dtype=np.uint64)
    out[0] = 1
    return np.multiply.accumulate(out)


def text_slices(column: pa.Array) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """``(first row, end row, bytes, offsets)`` of consecutive rows; null texts are empty."""
    column = pc.fill_null(column.cast(pa.large_string()), "")
    offsets = np.frombuffer(column.buffers()[1], dtype=np.int64)[column.offset:column.offset + len(column) + 1]
    data = column.buffers()[2]
    data = np.frombuffer(data, dtype=np.uint8) if data is not None else np.zeros(0, dtype=np.uint8)
    first = 0
    while first < len(column):
        end = int(np.searchsorted(offsets, offsets[first] + SLICE_BYTES, side="right")) - 1
        end = min(max(end, first + 1), len(column))
        yield first, end, data[offsets[first]:offsets[end]], offsets[first:end + 1] - offsets[first]
        first = end


def find_words(data: np.ndarray, offsets: np.ndarray, table: np.ndarray = SPACED, stem: int | None = None) -> Words:
    """All words of a slice in order; A-Z are hashed as a-z.

    With ``stem``, only a word's first ``stem`` bytes are hashed.
    """
    none = np.zeros(0, dtype=np.int64)
    if not len(data):
        return Words(none, none, none, np.zeros(0, dtype=np.uint64))
    inside = table[data]
    bounds = offsets[1:-1]
    bounds = bounds[(bounds > 0) & (bounds < len(data))]
    opens = inside.copy()
    opens[1:] &= ~inside[:-1]
    opens[bounds] = inside[bounds]
    closes = inside.copy()
    closes[:-1] &= ~inside[1:]
    closes[bounds - 1] = inside[bounds - 1]
    start, end = np.flatnonzero(opens), np.flatnonzero(closes) + 1
    up, down = _Powers.upto(len(data) + 1)
    total = np.zeros(len(data) + 1, dtype=np.uint64)
    np.cumsum(_FOLDED[data] * up[:len(data)], out=total[1:])
    last = end if stem is None else np.minimum(end, start + stem)
    hashes = mix((total[last] - total[start]) * down[start])
    row = np.repeat(np.arange(len(offsets) - 1), np.diff(np.searchsorted(start, offsets)))
    return Words(row, start, end, hashes)


def byte_hashes(data: np.ndarray) -> Callable[[np.ndarray | slice, np.ndarray | int], np.ndarray]:
    """A function of starts and sizes that hashes these stretches of ``data``, letter case included.

    The starts can be a slice if all stretches have one size.
    """
    up, down = _Powers.upto(len(data) + 1)
    total = np.zeros(len(data) + 1, dtype=np.uint64)
    np.cumsum(_CODES[data] * up[:len(data)], out=total[1:])

    def hashed(start: np.ndarray | slice, size: np.ndarray | int) -> np.ndarray:
        end = slice(start.start + size, start.stop + size) if isinstance(start, slice) else start + size
        return mix((total[end] - total[start]) * down[start])
    return hashed


def shingles(words: np.ndarray, size: int) -> np.ndarray:
    """Hash of every run of ``size`` consecutive words of one text."""
    if len(words) < size:
        return np.zeros(0, dtype=np.uint64)
    n = len(words) - size + 1
    out = np.zeros(n, dtype=np.uint64)
    for i in range(size):
        out = out * np.uint64(_BASE) + words[i:i + n]
    return mix(out)
