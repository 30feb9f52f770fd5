"""A count-min sketch of a whole corpus, merged from the sketches of its parts.

Every task adds what its documents hold to a sparse sketch of its own; the
parts are summed range by range, and each merged counter is kept as a two-bit
level.  Counters only ever overestimate, so "at most once" is certain, while a
higher level may come from a collision.  The merged sketch has a fixed largest
size (``max_bits`` cells of two bits for each row), whatever the corpus holds;
a larger corpus makes it less selective, never wrong.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame

from footpath.llm.words import Batch, read_batch

_ROW_FACTORS = (0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9)
_RANGE_BITS = 6


@dataclass
class Sketch:
    """Levels of a merged sketch: 0 for at most one, then one more for each threshold reached."""

    bits: int
    rows: list[Broadcast]

    def levels(self, items: np.ndarray) -> np.ndarray:
        """The smallest level over the sketch's rows, for each item."""
        least = np.full(len(items), 3, dtype=np.uint8)
        for row, packed in enumerate(self.rows):
            cell = _cells(items, row, self.bits)
            level = packed.value[cell >> np.uint64(2)] >> ((cell & np.uint64(3)) << np.uint64(1)).astype(np.uint8)
            np.minimum(least, level & 3, out=least)
        return least

    def release(self) -> None:
        """Free the sketch on all machines; nothing that is still to run may use it."""
        for row in self.rows:
            row.destroy()


def _cells(items: np.ndarray, row: int, bits: int) -> np.ndarray:
    return (items * np.uint64(_ROW_FACTORS[row])) >> np.uint64(64 - bits)


def sketch_bits(size: int, max_bits: int) -> int:
    """Cells, as a power of two, for one item a word of ``size`` bytes of text: twice as many cells as items."""
    return min(max_bits, max(16, int(size / 6 * 2).bit_length()))


def merged_sketch(
    texts: DataFrame,
    column: str,
    items: Callable[[Batch], np.ndarray],
    bits: int,
    depth: int,
    thresholds: tuple[int, int, int],
) -> Sketch:
    """Count ``items`` of all texts in ``depth`` rows of ``2 ** bits`` cells."""
    cell_bits = bits - _RANGE_BITS

    def parts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = items(read_batch(batch.column(0)))
            for row in range(depth):
                cells = np.sort(_cells(found, row, bits).astype(np.uint32))
                first = np.flatnonzero(np.append(True, cells[1:] != cells[:-1])) if len(cells) else np.zeros(0, np.int64)
                counts = np.minimum(np.diff(np.append(first, len(cells))), 65535).astype(np.uint16)
                cells = cells[first]
                edges = np.searchsorted(cells, np.arange(1, (1 << _RANGE_BITS) + 1, dtype=np.uint64) << np.uint64(cell_bits))
                low = 0
                for part, high in enumerate(edges.tolist()):
                    if high > low:
                        own = cells[low:high] & np.uint32((1 << cell_bits) - 1)
                        yield pa.RecordBatch.from_arrays(
                            [pa.array([row << _RANGE_BITS | part], pa.int32()), pa.array([own.tobytes()], pa.binary()), pa.array([counts[low:high].tobytes()], pa.binary())],
                            ["part", "cells", "counts"],
                        )
                    low = high

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, total = None, None
        for batch in batches:
            for part, cells, counts in zip(*(c.to_pylist() for c in batch.columns)):
                if part != current:
                    if total is not None:
                        yield _packed(current, total, thresholds)
                    current, total = part, np.zeros(1 << cell_bits, dtype=np.uint32)
                total[np.frombuffer(cells, np.uint32)] += np.frombuffer(counts, np.uint16)
        if total is not None:
            yield _packed(current, total, thresholds)

    sparse = texts.select(column).mapInArrow(parts, "part int, cells binary, counts binary")
    merged = sparse.repartition("part").sortWithinPartitions("part").mapInArrow(merge, "part int, levels binary")
    levels = np.zeros((depth, 1 << _RANGE_BITS, 1 << (cell_bits - 2)), dtype=np.uint8)
    for part, packed in merged.collect():
        levels[part >> _RANGE_BITS, part & ((1 << _RANGE_BITS) - 1)] = np.frombuffer(packed, np.uint8)
    context = texts.sparkSession.sparkContext
    return Sketch(bits, [context.broadcast(levels[row].reshape(-1)) for row in range(depth)])


def _packed(part: int, total: np.ndarray, thresholds: tuple[int, int, int]) -> pa.RecordBatch:
    level = np.zeros(len(total), dtype=np.uint8)
    for least in thresholds:
        level += total >= least
    level = level.reshape(-1, 4)
    packed = level[:, 0] | level[:, 1] << 2 | level[:, 2] << 4 | level[:, 3] << 6
    return pa.RecordBatch.from_arrays([pa.array([part], pa.int32()), pa.array([packed.tobytes()], pa.binary())], ["part", "levels"])
