"""Words and substrings of many texts at once, as numpy arrays.

Operators that look at every word or byte of a corpus take Arrow batches and
work on the UTF-8 bytes of all their texts together. A batch is cut into
slices of a quarter of a megabyte, so a task's memory does not depend on how many
rows a batch has; only a single very long text makes a larger slice.

Strings are told apart by 64-bit hashes: a polynomial over random values,
mixed afterwards. Prefix sums of the polynomial give the hash of any
substring in constant time.
"""

from __future__ import annotations

import string
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

SLICE_BYTES = 1 << 18

_BASE = np.uint64(0x9E3779B97F4A7C15)
_INVERSE = np.uint64(pow(0x9E3779B97F4A7C15, -1, 1 << 64))
_BYTE_VALUES = np.random.Generator(np.random.PCG64(20240229)).integers(
    1, 1 << 63, 256, dtype=np.uint64
)

WHITE_SPACE = np.zeros(256, dtype=bool)
WHITE_SPACE[[0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D]] = True
PUNCTUATION = np.zeros(256, dtype=bool)
PUNCTUATION[list(string.punctuation.encode())] = True
LOWER_CASE = np.arange(256, dtype=np.uint8)
LOWER_CASE[ord("A") : ord("Z") + 1] += 32


class Texts(NamedTuple):
    """Some rows' texts: ``data[starts[i]:ends[i]]`` are the bytes of row
    ``first + i`` of the batch. A null text is empty."""

    first: int
    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray


class Units(NamedTuple):
    """The words (or bytes) of some texts in order: where each starts and
    ends in the data, and its hash. ``bounds[i]:bounds[i + 1]`` are those of
    the slice's text ``i``."""

    start: np.ndarray
    end: np.ndarray
    hash: np.ndarray
    bounds: np.ndarray

    def rows(self) -> np.ndarray:
        """The text of each unit."""
        return np.repeat(np.arange(len(self.bounds) - 1), np.diff(self.bounds))


def slices(column: pa.Array | pa.ChunkedArray, max_bytes: int = SLICE_BYTES) -> Iterator[Texts]:
    """The column's texts in slices of at most ``max_bytes`` bytes, or of one
    text if that is longer."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    kind = pa.large_binary() if pa.types.is_binary(column.type) else pa.large_string()
    column = column.cast(kind).fill_null(b"" if kind == pa.large_binary() else "")
    if not len(column):
        return
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, dtype=np.int64)[column.offset : column.offset + len(column) + 1]
    data = np.frombuffer(data, dtype=np.uint8) if data is not None else np.zeros(0, np.uint8)
    first = 0
    while first < len(column):
        last = int(np.searchsorted(offsets, offsets[first] + max_bytes, "right")) - 1
        last = min(max(last, first + 1), len(column))
        own = offsets[first : last + 1] - offsets[first]
        yield Texts(first, data[offsets[first] : offsets[last]], own[:-1], own[1:])
        first = last


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over the whole 64-bit value."""
    x = x ^ (x >> np.uint64(30))
    x *= np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


_POWERS = [np.ones(1, np.uint64), np.ones(1, np.uint64)]


def _powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """The first ``n`` powers of the base and of its inverse modulo 2**64."""
    if len(_POWERS[0]) < n:
        size = max(n, SLICE_BYTES + 1)
        for i, base in enumerate((_BASE, _INVERSE)):
            table = np.full(size, base, np.uint64)
            table[0] = 1
            _POWERS[i] = np.multiply.accumulate(table)
    return _POWERS[0][:n], _POWERS[1][:n]


class Hashes:
    """Hashes of any part of a sequence of 64-bit values."""

    def __init__(self, values: np.ndarray):
        up, self._down = _powers(len(values) + 1)
        self._sums = np.zeros(len(values) + 1, np.uint64)
        np.cumsum(values * up[:-1], out=self._sums[1:])

    def of(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        """The hash of ``values[start:end]`` for each pair of bounds."""
        return mix((self._sums[end] - self._sums[start]) * self._down[start] + (end - start).astype(np.uint64))


def single_bytes(texts: Texts) -> Units:
    """Every byte as a unit of its own."""
    at = np.arange(len(texts.data) + 1)
    return Units(at[:-1], at[1:], _BYTE_VALUES[texts.data], np.append(texts.starts, len(texts.data)))


def words(texts: Texts, lower_case: bool = False, bare: bool = False) -> Units:
    """Maximal runs of bytes other than ASCII white space, within each text;
    ``lower_case`` reads A-Z as a-z. ``bare`` leaves out the punctuation at
    both ends of a word, unless it has nothing else."""
    data = LOWER_CASE[texts.data] if lower_case else texts.data
    space = WHITE_SPACE[data]
    before = np.ones(len(data) + 1, bool)
    before[1:] = space
    after = np.ones(len(data) + 1, bool)
    after[:-1] = space
    before[texts.starts] = True
    after[texts.ends] = True
    start = np.flatnonzero(~space & before[:-1])
    end = np.flatnonzero(~space & after[1:]) + 1
    bounds = np.searchsorted(start, np.append(texts.starts, len(data)))
    if bare and len(start):
        mark = PUNCTUATION[data]
        # Typographic quotes, dashes and dots have three bytes, the first two of them E2 80.
        wide = np.flatnonzero((data[:-2] == 0xE2) & (data[1:-1] == 0x80))
        mark[wide] = mark[wide + 1] = mark[wide + 2] = True
        inner = np.flatnonzero(~mark & ~space)
        first, last = np.searchsorted(inner, start), np.searchsorted(inner, end) - 1
        some = first <= last
        start[some], end[some] = inner[first[some]], inner[last[some]] + 1
    return Units(start, end, Hashes(_BYTE_VALUES[data]).of(start, end), bounds)


def first_minimum(values: np.ndarray, width: int) -> np.ndarray:
    """For each window of ``width`` neighbouring values, the position of its
    smallest one by the upper 32 bits, the leftmost on a tie."""
    n = len(values) - width + 1
    if n <= 0:
        return np.zeros(0, np.int64)
    keys = np.full(-(-len(values) // width) * width, np.iinfo(np.uint64).max, np.uint64)
    keys[: len(values)] = values & np.uint64(0xFFFFFFFF00000000)
    keys[: len(values)] |= np.arange(len(values), dtype=np.uint64)
    blocks = keys.reshape(-1, width)
    ahead = np.minimum.accumulate(blocks, axis=1).ravel()
    back = np.minimum.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].ravel()
    smallest = np.minimum(back[:n], ahead[width - 1 : width - 1 + n])
    return (smallest & np.uint64(0xFFFFFFFF)).astype(np.int64)
