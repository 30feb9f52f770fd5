"""Keys of many documents, packed into one list for each part of the key range.

A list costs little more than its numbers, where a row for each key would cost
several times as much to shuffle.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Bytes of text for each part of the key range.
PART_BYTES = 16 << 20

_LEAST_PART_BITS = 4


def text_bytes(texts: DataFrame, column: str) -> int:
    """The length of all texts of a column."""
    return texts.agg(F.sum(F.octet_length(column))).first()[0] or 0


def part_bits(size: int) -> int:
    """The leading bits of a key that name its part, for ``size`` bytes of text."""
    return max(_LEAST_PART_BITS, (size // PART_BYTES).bit_length())


def part_edges(keys: np.ndarray, bits: int) -> list[int]:
    """Where each part begins among ascending keys, and the end."""
    lowest = np.arange(1 << bits, dtype=np.uint64) << np.uint64(64 - bits)
    return [*np.searchsorted(keys, lowest).tolist(), len(keys)]


def parts(keys: np.ndarray, bits: int, *columns: np.ndarray) -> Iterator[tuple[int, *tuple[bytes, ...]]]:
    """The number of each part that has keys, and its share of every column, packed; keys are ascending."""
    edges = part_edges(keys, bits)
    for part, (low, high) in enumerate(zip(edges, edges[1:])):
        if high > low:
            yield part, *(column[low:high].tobytes() for column in columns)


def packed_table(rows: list[tuple], schema: dict[str, pa.DataType]) -> pa.Table:
    """Rows as an Arrow table, also when there are none."""
    columns = list(zip(*rows)) or [()] * len(schema)
    return pa.table([pa.array(c, kind) for c, kind in zip(columns, schema.values())], list(schema))


def unpacked(column: pa.ChunkedArray, kind: str) -> list[np.ndarray]:
    """The packed numbers of each row."""
    return [np.frombuffer(x.as_buffer(), kind) for x in column]
