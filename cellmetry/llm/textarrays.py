"""Words and n-grams of whole Arrow batches as numpy arrays.

Texts stay one flat UTF-8 byte array; words are (start, end) spans in it. A word is a longest run
of characters other than ASCII white space. Batches are cut into chunks of about ``CHUNK_BYTES``
bytes, always between texts, so memory follows the longest single text and not the batch.

Hashes are 64 bits: two different words or word sequences share one with a chance of about 2**-64.
"""

from __future__ import annotations

import functools
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from cellmetry.llm.xxh64 import xxh64_spans

CHUNK_BYTES = 1 << 20

_U = np.uint64
_BASE = _U(0x9E3779B97F4A7C15)

SPACE = np.zeros(256, bool)
SPACE[[9, 10, 11, 12, 13, 32]] = True


def mix(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly (a bijection, so equality is kept)."""
    x = x ^ (x >> _U(30))
    x *= _U(0xBF58476D1CE4E5B9)
    x ^= x >> _U(27)
    x *= _U(0x94D049BB133111EB)
    x ^= x >> _U(31)
    return x


@functools.lru_cache(maxsize=2)
def _power_table(n: int) -> tuple[np.ndarray, np.ndarray]:
    inverse = _U(pow(int(_BASE), -1, 1 << 64))
    powers = []
    for factor in (_BASE, inverse):
        p = np.full(n, factor, _U)
        p[0] = 1
        powers.append(np.multiply.accumulate(p))
    return powers[0], powers[1]


def _powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    size = max(1 << 21, 1 << int(n).bit_length())
    up, down = _power_table(size)
    return up[:n], down[:n]


def _prefix_sums(values: np.ndarray) -> np.ndarray:
    sums = np.zeros(len(values) + 1, _U)
    np.cumsum(values * _powers(len(values))[0], out=sums[1:])
    return sums


def sequence_hashes(values: np.ndarray, length: int) -> np.ndarray:
    """A hash of every run of ``length`` consecutive values, one per start."""
    n = len(values) - length + 1
    if n <= 0:
        return np.zeros(0, _U)
    sums = _prefix_sums(values)
    return mix((sums[length:] - sums[:n]) * _powers(n)[1])


def sliding_min(values: np.ndarray, width: int) -> np.ndarray:
    """The smallest of every ``width`` consecutive values."""
    have = 1
    while have < width:
        step = min(have, width - have)
        values = np.minimum(values[:-step], values[step:]) if len(values) > step else values[:0]
        have += step
    return values


class Texts:
    """Some texts of a batch: flat bytes, text offsets and word spans.

    ``first`` and ``stop`` are the texts' positions in the batch. ``word_first[i]`` is the index of
    text i's first word; ``word_text`` gives the text of each word.
    """

    def __init__(self, data: np.ndarray, offsets: np.ndarray, first: int):
        self.data, self.offsets, self.first = data, offsets, first
        self.n = len(offsets) - 1
        self.stop = first + self.n

    @functools.cached_property
    def spans(self) -> tuple[np.ndarray, np.ndarray]:
        filled = ~SPACE[self.data]
        edge = np.zeros(len(filled) + 1, bool)
        edge[self.offsets] = True
        start = filled.copy()
        start[1:] &= ~filled[:-1] | edge[1:-1]
        end = filled.copy()
        end[:-1] &= ~filled[1:] | edge[1:-1]
        return np.flatnonzero(start), np.flatnonzero(end) + 1

    @functools.cached_property
    def word_first(self) -> np.ndarray:
        return np.searchsorted(self.spans[0], self.offsets)

    @functools.cached_property
    def word_text(self) -> np.ndarray:
        return np.repeat(np.arange(self.n), np.diff(self.word_first))

    @functools.cached_property
    def word_hashes(self) -> np.ndarray:
        return xxh64_spans(self.data, *self.spans)

    def windows(self, length: int) -> tuple[np.ndarray, np.ndarray]:
        """Hash of every window of ``length`` words, and whether it lies within one text."""
        text = self.word_text
        inside = text[length - 1:] == text[:len(text) - length + 1] if len(text) >= length else np.zeros(0, bool)
        return sequence_hashes(self.word_hashes, length), inside

    def sums(self, per_byte: np.ndarray) -> np.ndarray:
        """Totals per text of a value given for each byte."""
        total = np.zeros(len(per_byte) + 1, np.int64)
        np.cumsum(per_byte, out=total[1:])
        return np.diff(total[self.offsets])


def text_chunks(column: pa.Array, max_bytes: int = CHUNK_BYTES) -> Iterator[Texts]:
    """The texts of an Arrow string column in chunks; a null counts as an empty text."""
    column = pc.fill_null(column, "").cast(pa.large_binary())
    if not len(column):
        return
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64)[column.offset:column.offset + len(column) + 1]
    data = np.frombuffer(data, np.uint8) if data else np.zeros(0, np.uint8)
    first = 0
    while first < len(column):
        stop = max(int(np.searchsorted(offsets, offsets[first] + max_bytes, "right")) - 1, first + 1)
        yield Texts(data[offsets[first]:offsets[stop]], offsets[first:stop + 1] - offsets[first], first)
        first = stop


def ragged(parts: np.ndarray, sizes: np.ndarray, kind: pa.DataType) -> pa.Array:
    """An Arrow list column from flat values and the length of each list."""
    offsets = np.zeros(len(sizes) + 1, np.int32)
    np.cumsum(sizes, out=offsets[1:])
    return pa.ListArray.from_arrays(pa.array(offsets), pa.array(parts, kind))
