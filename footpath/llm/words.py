"""Words of whole documents as 64-bit hashes, computed a record batch at a time.

A word is a maximal run of bytes other than the ASCII white space characters
(space, tab, line feed, vertical tab, form feed, carriage return).  The hash of
a word is a sum of random per-byte numbers times powers of an odd base, so one
pass of numpy over a batch's bytes yields the hashes of all its words.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

WHITE_SPACE = np.zeros(256, dtype=bool)
WHITE_SPACE[[9, 10, 11, 12, 13, 32]] = True

_BLOCK_BYTES = 1 << 16
_BASE = 0x9E3779B97F4A7C15
_ALL_BITS = (1 << 64) - 1


def _byte_numbers(seed: int, fold_case: bool) -> np.ndarray:
    numbers = np.random.default_rng(seed).integers(1, 1 << 63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
    numbers[WHITE_SPACE] = 0
    if fold_case:
        numbers[ord("A") : ord("Z") + 1] = numbers[ord("a") : ord("z") + 1]
    return numbers


def _powers(base: int, n: int) -> np.ndarray:
    steps = np.full(n, base, dtype=np.uint64)
    steps[:1] = 1
    return np.multiply.accumulate(steps)


class _PowerTable:
    """Powers of the hash base and of its inverse, grown on demand."""

    def __init__(self):
        self.up = self.down = np.ones(0, dtype=np.uint64)

    def at_least(self, n: int) -> tuple[np.ndarray, np.ndarray]:
        if len(self.up) < n:
            size = max(n, 2 * _BLOCK_BYTES)
            self.up, self.down = _powers(_BASE, size), _powers(pow(_BASE, -1, 1 << 64), size)
        return self.up, self.down


_TABLE = _PowerTable()


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit numbers so that every input bit reaches every output bit."""
    x = x ^ (x >> np.uint64(30))
    x *= np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


@dataclass
class Batch:
    """The texts of one record batch: their bytes, where each text begins, and its words.

    ``first_word`` has one entry more than there are documents; the words of
    document ``i`` are ``first_word[i]:first_word[i + 1]``.
    """

    data: np.ndarray
    bounds: np.ndarray
    word_start: np.ndarray
    first_word: np.ndarray

    @property
    def words_per_doc(self) -> np.ndarray:
        return np.diff(self.first_word)

    def doc_of_word(self) -> np.ndarray:
        return np.repeat(np.arange(len(self.bounds) - 1), self.words_per_doc)

    def text(self, i: int) -> bytes:
        return self.data[self.bounds[i] : self.bounds[i + 1]].tobytes()

    def hashes(self, seed: int = 1, fold_case: bool = False) -> np.ndarray:
        """One number for each word; ``fold_case`` reads A-Z as a-z."""
        numbers = _byte_numbers(seed, fold_case)
        starts = self.word_start
        out = np.empty(len(starts), dtype=np.uint64)
        if not len(starts):
            return out
        ends = np.append(starts[1:], len(self.data))
        k = 0
        while k < len(starts):
            # Blocks of whole words, so the powers needed stay few.
            stop = max(k + 1, int(np.searchsorted(ends, starts[k] + _BLOCK_BYTES, side="right")))
            low, high = int(starts[k]), int(ends[stop - 1])
            up, down = _TABLE.at_least(high - low)
            values = numbers[self.data[low:high]]
            values *= up[: high - low]
            own = starts[k:stop] - low
            out[k:stop] = np.add.reduceat(values, own) * down[own]
            k = stop
        return mix(out)


def read_batch(column: pa.Array | pa.ChunkedArray) -> Batch:
    """Find the words of a batch of texts.  A null text has no words."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = pc.fill_null(column.cast(pa.large_binary()), b"")
    _, offsets, data = column.buffers()
    bounds = np.frombuffer(offsets, dtype=np.int64)[column.offset : column.offset + len(column) + 1] if offsets else np.zeros(1, np.int64)
    low, high = int(bounds[0]), int(bounds[-1])
    data = np.frombuffer(data, dtype=np.uint8)[low:high] if data is not None and high > low else np.zeros(0, np.uint8)
    bounds = bounds - low
    start = ~WHITE_SPACE[data]
    inside = start.copy()
    start[1:] &= ~inside[:-1]
    edges = bounds[:-1][bounds[:-1] < len(data)]
    start[edges] = inside[edges]
    word_start = np.flatnonzero(start)
    return Batch(data, bounds, word_start, np.searchsorted(word_start, bounds))


def in_slices(batches: Iterable[pa.RecordBatch | pa.Array], rows: int = 1000) -> Iterator[pa.RecordBatch | pa.Array]:
    """The same rows in smaller batches or columns, so that numbers made for every byte or word stay few."""
    for batch in batches:
        for low in range(0, len(batch), rows):
            yield batch.slice(low, rows)


def window_hashes(hashes: np.ndarray, size: int) -> np.ndarray:
    """The hash of every run of ``size`` consecutive words, by its first word.

    Runs may cross documents; ``window_starts`` says which do not.
    """
    n = len(hashes) - size + 1
    if n <= 0:
        return np.zeros(0, dtype=np.uint64)
    out = np.zeros(n, dtype=np.uint64)
    factor = 1
    for j in range(size):
        out += hashes[j : j + n] * np.uint64(factor)
        factor = factor * 0xD1342543DE82EF95 & _ALL_BITS
    return mix(out)


def window_starts(batch: Batch, size: int) -> np.ndarray:
    """First words of the windows of ``size`` words that lie within one document."""
    n = len(batch.word_start) - size + 1
    if n <= 0:
        return np.zeros(0, dtype=np.int64)
    inside = np.zeros(n + size, dtype=bool)
    inside[:n] = True
    for end in batch.first_word[1:-1]:
        inside[max(0, end - size + 1) : end] = False
    return np.flatnonzero(inside[:n])


def shingle_sets(batch: Batch, hashes: np.ndarray, size: int) -> list[np.ndarray]:
    """The distinct shingles of each document of the batch, in ascending order.

    A document with fewer than ``size`` words has one shingle, its whole word
    sequence; one without words has none.
    """
    shingles = window_hashes(hashes, size)
    sets = []
    for first, last in zip(batch.first_word[:-1].tolist(), batch.first_word[1:].tolist()):
        if last - first >= size:
            own = np.sort(shingles[first : last - size + 1])
            new = np.ones(len(own), dtype=bool)
            np.not_equal(own[1:], own[:-1], out=new[1:])
            sets.append(own if new.all() else own[new])
        elif last > first:
            sets.append(window_hashes(hashes[first:last], last - first) ^ np.uint64(last - first))
        else:
            sets.append(shingles[:0])
    return sets
