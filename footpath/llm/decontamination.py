"""Benchmark passages inside documents.

A benchmark item is compared with every window of its own size in every
document, by the weighted similarity of their shingles.  A window that is
similar enough lacks only a few of the item's shingles, at most ``m``.  So any
``m + 1`` of them include one that the window holds: these probes are looked up
among all shingles of the documents, and only what lies around a hit is compared.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from footpath.llm.words import read_batch, window_hashes

SHINGLE = 5
SIMILARITY = 0.8

#: Bytes of benchmark text searched for in one pass over the documents; more items take more passes.
ITEM_BYTES = 16 << 20


@dataclass
class ItemIndex:
    """Items with their shingles, and the probes of all items in ascending order.

    ``owners`` tells which item a probe belongs to.  Probe values are listed
    once in ``values``; those of value ``i`` are ``starts[i]:starts[i + 1]``.
    """

    ids: list[int]
    shingles: list[np.ndarray]
    values: np.ndarray
    starts: np.ndarray
    owners: np.ndarray


def index_items(items: list[tuple[int, bytes]]) -> ItemIndex:
    """Index the items that have at least one shingle."""
    batch = read_batch(pa.array([text for _, text in items], pa.binary()))
    hashes = batch.hashes(fold_case=True)
    ids, shingles = [], []
    for (item, _), first, last in zip(items, batch.first_word[:-1], batch.first_word[1:]):
        if last - first >= SHINGLE:
            ids.append(item)
            shingles.append(window_hashes(hashes[first:last], SHINGLE))
    if not ids:
        return ItemIndex([], [], np.zeros(0, np.uint64), np.zeros(1, np.int64), np.zeros(0, np.int64))
    _, slot, counts = np.unique(np.concatenate(shingles), return_inverse=True, return_counts=True)
    common = np.split(counts[slot], np.cumsum([len(s) for s in shingles])[:-1])
    # The rarest shingles lead to the fewest comparisons.
    probes = [np.unique(own[np.argsort(n, kind="stable")[: most_missing(len(own)) + 1]]) for own, n in zip(shingles, common)]
    owners = np.repeat(np.arange(len(ids)), [len(x) for x in probes])
    probes = np.concatenate(probes)
    order = np.argsort(probes, kind="stable")
    values, starts = np.unique(probes[order], return_index=True)
    return ItemIndex(ids, shingles, values, np.append(starts, len(probes)), owners[order])


def most_missing(size: int) -> int:
    """How many of an item's ``size`` shingles a similar window of the same size can lack."""
    return int(size * (1 - SIMILARITY) / (1 + SIMILARITY) + 1e-6)


def shared_weights(shingles: np.ndarray, item: np.ndarray) -> np.ndarray:
    """How many shingles each window of the item's size shares with it, repeated ones as often as both have them."""
    values, wanted = np.unique(item, return_counts=True)
    at = np.minimum(np.searchsorted(values, shingles), len(values) - 1)
    place = np.flatnonzero(values[at] == shingles)
    place = place[np.argsort(at[place], kind="stable")]
    value = at[place]
    # A shingle counts in the windows that hold fewer than the wanted number of equal ones before it.
    earlier = np.arange(len(place)) - wanted[value]
    full = earlier >= np.searchsorted(value, value)
    first = np.maximum(np.where(full, place[earlier] + 1, 0), place - len(item) + 1).clip(0)
    change = np.bincount(first, minlength=len(shingles) + 1) - np.bincount(place + 1, minlength=len(shingles) + 1)
    return np.cumsum(change)[: len(shingles) - len(item) + 1]


def find_items(shingles: np.ndarray, first_word: np.ndarray, index: ItemIndex) -> Iterator[tuple[int, int, float, int, int]]:
    """(document, item id, similarity, first word, number of words) of the best window of every item found.

    ``shingles`` run on over all documents of the batch; ``first_word`` says
    where each document begins.  Of equally good windows the first one counts.
    """
    slot = np.minimum(np.searchsorted(index.values, shingles), len(index.values) - 1)
    hit = np.flatnonzero(index.values[slot] == shingles)
    doc = np.searchsorted(first_word, hit, side="right") - 1
    inside = hit + SHINGLE <= first_word[doc + 1]
    hit, doc = hit[inside], doc[inside]
    low, count = index.starts[slot[hit]], np.diff(index.starts)[slot[hit]]
    owner = index.owners[np.repeat(low - np.cumsum(count) + count, count) + np.arange(count.sum())]
    hit, doc = np.repeat(hit, count), np.repeat(doc, count)
    order = np.lexsort((hit, owner, doc))
    hit, doc, owner = hit[order], doc[order], owner[order]
    new = np.flatnonzero(np.diff(doc, prepend=-1) | np.diff(owner, prepend=-1))
    last = np.append(new, len(hit))[1:] - 1
    for d, i, first_hit, last_hit in zip(*(x.tolist() for x in (doc[new], owner[new], hit[new], hit[last]))):
        item, begin = index.shingles[i], int(first_word[d])
        low = max(begin, first_hit - len(item) + 1)
        around = shingles[low : min(int(first_word[d + 1]) - SHINGLE + 1, last_hit + len(item))]
        if len(around) < len(item):
            continue
        shared = shared_weights(around, item)
        best = int(np.argmax(shared))
        similarity = float(shared[best] / (2 * len(item) - shared[best]))
        if similarity >= SIMILARITY:
            yield d, index.ids[i], similarity, low + best - begin, len(item) + SHINGLE - 1


def benchmark_passages(docs: DataFrame, benchmark: DataFrame, doc_id: str = "doc_id", text: str = "text", item_id: str = "item_id", item_text: str = "text") -> DataFrame:
    """Every benchmark item that a document holds, once: (doc_id, item_id, similarity, first_word, n_words).

    A-Z count as a-z.  Items with fewer than five words, null ones included,
    have no shingle and are found nowhere; nor is anything found in a document
    shorter than the item.  Items are read in blocks of bounded size, each
    searched for in one pass over the documents.
    """
    texts = docs.select(F.col(doc_id).cast("long"), F.col(text).cast("binary"))
    rows = benchmark.where(F.col(item_text).isNotNull()).select(F.col(item_id).cast("long"), F.col(item_text).cast("binary")).toLocalIterator()
    blocks, block, size = [], [], 0
    schema = "doc_id long, item_id long, similarity double, first_word long, n_words long"
    for item, body in rows:
        block.append((item, bytes(body)))
        size += len(body)
        if size >= ITEM_BYTES:
            blocks.append(texts.mapInArrow(_search(index_items(block)), schema))
            block, size = [], 0
    blocks.append(texts.mapInArrow(_search(index_items(block)), schema))
    return reduce(DataFrame.unionAll, blocks)


def _search(index: ItemIndex):
    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for record in batches if index.ids else ():
            batch = read_batch(record.column(1))
            shingles = window_hashes(batch.hashes(fold_case=True), SHINGLE)
            ids = record.column(0).to_pylist()
            rows = [(ids[doc], *found) for doc, *found in find_items(shingles, batch.first_word, index)]
            if rows:
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*rows)], ["doc_id", "item_id", "similarity", "first_word", "n_words"])

    return search
