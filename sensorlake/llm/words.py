"""Hashes of the words of many texts at once.

Texts stay in the Arrow buffer Spark sends: every step works on all bytes of
a slice of rows together, so no Python object is made per word.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Rows are handled together up to this many bytes of text; a longer text is alone.
SLICE_BYTES = 1 << 20

WHITE_SPACE = b" \t\n\v\f\r"


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that every input bit reaches every output bit."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def stream(seed: int, n: int) -> np.ndarray:
    """``n`` fixed pseudo-random 64-bit values, the same in every process."""
    return mix(np.uint64(seed << 32) + np.arange(1, n + 1, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15))


# Multipliers of the places in a word; they repeat after 65,536 bytes.
_PLACE = stream(2, 1 << 16) | np.uint64(1)


class Separators:
    """Which bytes separate words, with a random value for each other byte.

    Unless ``cased``, upper-case A-Z share the values of a-z, so words are compared without case.
    """

    def __init__(self, separators: bytes, cased: bool = False):
        self.is_word = np.ones(256, bool)
        self.is_word[list(separators)] = False
        self.value = stream(1, 256)
        if not cased:
            self.value[65:91] = self.value[97:123]
        self.value[~self.is_word] = 0


SPACED = Separators(WHITE_SPACE)


class Remembered(dict):
    """Remembers what ``make`` gave for each key; of many keys, those used lately.

    Once ``limit`` keys are held they become the older half.  Keys that are
    asked for again move on from there before the older half is dropped.
    """

    def __init__(self, limit: int = 500_000):
        super().__init__()
        self.limit, self.older = limit, {}

    def make(self, key):
        raise NotImplementedError

    def __missing__(self, key):
        if len(self) >= self.limit:
            self.older = dict(self)
            self.clear()
        value = self.older.get(key)
        value = self[key] = self.make(key) if value is None else value
        return value


class Words(NamedTuple):
    """``hashes[bounds[i]:bounds[i + 1]]`` are the words of text ``i``, in order."""

    hashes: np.ndarray
    bounds: np.ndarray


def texts_of(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all texts and where each begins and ends; a null text is empty."""
    column = pc.fill_null(column, "")
    if not pa.types.is_large_string(column.type):
        column = column.cast(pa.large_string())
    _, places, data = column.buffers()
    offsets = np.frombuffer(places, np.int64)[column.offset : column.offset + len(column) + 1]
    if data is None or not len(column):
        return np.zeros(0, np.uint8), np.zeros(len(column) + 1, np.int64)
    return np.frombuffer(data, np.uint8)[offsets[0] : offsets[-1]], offsets - offsets[0]


def slices(
    batches: Iterator[pa.RecordBatch], column: str = "text", limit: int = SLICE_BYTES, rows: int = 1 << 31
) -> Iterator[pa.RecordBatch]:
    """Cut batches so that each part has at most ``rows`` texts of at most ``limit`` bytes together, or one text."""
    for batch in batches:
        ends = np.cumsum(pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False))
        at = 0
        while at < batch.num_rows:
            done = ends[at - 1] if at else 0
            to = min(at + rows, max(at + 1, int(np.searchsorted(ends, done + limit, "right"))))
            yield batch.slice(at, to - at)
            at = to


def hash_words(column: pa.Array, separators: Separators = SPACED) -> Words:
    """64-bit hashes of the words of every text of a column."""
    data, offsets = texts_of(column)
    is_word = separators.is_word[data]
    begins = is_word.copy()
    begins[1:] &= ~is_word[:-1]
    first = offsets[:-1][offsets[:-1] < len(data)]
    begins[first] = is_word[first]
    starts = np.flatnonzero(begins)
    bounds = np.searchsorted(starts, offsets)
    if not len(starts):
        return Words(np.zeros(0, np.uint64), bounds)
    data = data[starts[0] :]
    starts = starts - starts[0]
    place = np.arange(len(data)) - np.repeat(starts, np.diff(starts, append=len(data)))
    # A word is the sum of its bytes' values, each times the value of its place.
    value = separators.value[data] * _PLACE[place & (len(_PLACE) - 1)]
    return Words(mix(np.add.reduceat(value, starts)), bounds)
