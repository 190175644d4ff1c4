"""Words of Arrow text columns as 64-bit hashes, and hashes of word windows.

Texts stay in Arrow's byte buffers: no Python string is made per word. A polynomial over the bytes, modulo
2**64, is summed once per block of texts; the hash of any span is then a difference of two sums, moved to
exponent zero by the inverse power. The same works one level up, over the words of a window.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

BASES = (0x9E3779B97F4A7C15, 0xD1342543DE82EF95)
_tables: dict[int, tuple[np.ndarray, np.ndarray]] = {}


def _codes(letters: bytes) -> np.ndarray:
    """Per byte its value inside a word, or 0 where it ends one."""
    codes = np.zeros(256, np.uint64)
    codes[list(letters)] = np.array(list(letters), np.uint64) + np.uint64(1)
    return codes


#: Words are what white space (space, tab to carriage return) leaves.
SPACED = _codes(bytes(set(range(256)) - {0x20, *range(0x09, 0x0E)}))
#: Words are runs of ASCII letters and digits and of all other non-ASCII text; A-Z count as a-z.
FOLDED = _codes(b"0123456789abcdefghijklmnopqrstuvwxyz" + bytes(range(0x80, 0x100)))
FOLDED[ord("A") : ord("Z") + 1] = FOLDED[ord("a") : ord("z") + 1]


class Words(NamedTuple):
    """The words of the rows from `row` on; row k of them has the words first[k] to first[k + 1].

    Each word lies at begin to end in the column's bytes.
    """

    row: int
    first: np.ndarray
    hashes: np.ndarray
    begin: np.ndarray | None = None
    end: np.ndarray | None = None

    def owners(self) -> np.ndarray:
        """For each word its row, counted from `row`."""
        return np.repeat(np.arange(len(self.first) - 1), np.diff(self.first))


def _powers(base: int, n: int) -> tuple[np.ndarray, np.ndarray]:
    """The first n powers of an odd base modulo 2**64, and their inverses."""
    if base not in _tables or len(_tables[base][0]) < n:
        size = max(4096, int(n) + int(n) // 4)
        series = []
        for x in (base, pow(base, -1, 1 << 64)):
            steps = np.full(size, x, np.uint64)
            steps[0] = 1
            series.append(np.cumprod(steps, dtype=np.uint64))
        _tables[base] = (series[0], series[1])
    return _tables[base]


def mixed(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values."""
    x = x ^ (x >> np.uint64(32))
    x = x * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(29))


class Spans:
    """Hashes of spans of a sequence of 64-bit values."""

    def __init__(self, values: np.ndarray, base: int = BASES[0]):
        powers, self._inverse = _powers(base, len(values) + 1)
        self._sums = np.zeros(len(values) + 1, np.uint64)
        np.cumsum(values * powers[: len(values)], out=self._sums[1:])

    def __call__(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        return mixed((self._sums[end] - self._sums[start]) * self._inverse[start])


def words_of(texts: pa.Array, codes: np.ndarray, block_bytes: int = 1 << 20) -> Iterator[Words]:
    """Hash the words of every text, in blocks of about `block_bytes`; a null text has no words."""
    texts = texts.cast(pa.large_string()).fill_null("")
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)
    low = 0
    while low < len(texts):
        high = max(low + 1, int(np.searchsorted(offsets, offsets[low] + block_bytes, "right")) - 1)
        values = codes[data[offsets[low] : offsets[high]]]
        bounds = offsets[low : high + 1] - offsets[low]
        inside = np.zeros(len(values) + 2, bool)
        np.not_equal(values, 0, out=inside[1:-1])
        after, before = inside[1:-1] & ~inside[:-2], inside[1:-1] & ~inside[2:]
        starts = bounds[:-1][bounds[:-1] < len(values)]
        after[starts] = inside[1:-1][starts]
        ends = bounds[1:][bounds[1:] > 0] - 1
        before[ends] = inside[1:-1][ends]
        begin, end = np.flatnonzero(after), np.flatnonzero(before) + 1
        yield Words(low, np.searchsorted(begin, bounds), Spans(values)(begin, end), begin + offsets[low], end + offsets[low])
        low = high
