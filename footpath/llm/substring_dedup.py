"""Removal of passages that an earlier document already holds.

A window of consecutive words is repeated when a document with a smaller id
holds the same words.  Documents are dealt into blocks by a hash, and blocks
ask each other twice, in packed lists with one entry for each distinct key of a
block:

* which anchors do other blocks hold as well?  A window's anchor is the smallest
  hash among its shorter runs of words.  Equal windows have equal anchors, and
  neighbouring windows mostly share one, so there are few of them;
* which windows with such an anchor start in another block's document with a
  smaller id?

However common a passage is, a block asks for it once.  No list grows with the
corpus: there are more blocks and more parts of the key range instead.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from footpath.llm.key_parts import packed_table, part_bits, part_edges, parts, text_bytes, unpacked
from footpath.llm.words import Batch, mix, read_batch, window_hashes, window_starts

WINDOW = 13
ANCHOR = 5

#: Bytes of text for each block of documents.
BLOCK_BYTES = 4 << 20

_LEAST_BLOCKS = 32

_PART, _BLOCK = {"part": pa.int32()}, {"block": pa.int32()}


def _anchors(batch: Batch, hashes: np.ndarray, window: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Window starts, each one's anchor, and where a new anchor or document begins."""
    size = min(ANCHOR, window)
    starts = window_starts(batch, window)
    runs = window_hashes(hashes, size)
    least = runs[: max(0, len(hashes) - window + 1)].copy()
    for shift in range(1, window - size + 1):
        np.minimum(least, runs[shift : shift + len(least)], out=least)
    anchors = least[starts]
    new = np.ones(len(starts), dtype=bool)
    new[1:] = (anchors[1:] != anchors[:-1]) | (np.diff(starts) > 1)
    return starts, anchors, new


def remove_repeated_passages(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", window: int = WINDOW) -> DataFrame:
    """Cut every word covered by a window whose words also start in a document with a smaller id.

    Returns the rows and columns of ``docs`` with ``n_words``, ``n_removed``
    and ``kept`` (the words left, joined by single spaces) added.  Windows are
    judged on the input, not on what is left of it.  A null text counts as
    empty; a document with fewer than ``window`` words or a null id keeps all
    its words.  Rows that share an id never remove words from each other.
    """
    size = text_bytes(docs, text)
    n_blocks, bits = max(_LEAST_BLOCKS, size // BLOCK_BYTES), part_bits(size)

    key = F.col(doc_id).cast("long")
    block = F.pmod(F.xxhash64(key, text), F.lit(n_blocks)).cast("int")
    rows = docs.select(F.struct("*").alias("doc"), key.alias("id"), block.alias("block"))
    blocks = rows.groupBy("block")

    def read(table: pa.Table) -> tuple[int, pa.Table, np.ndarray, Batch]:
        """The block's number, its rows by ascending id, their ids (null: the largest number), and their words."""
        table = table.take(pc.sort_indices(table["id"]))
        ids = table["id"].fill_null(np.iinfo(np.int64).max).to_numpy()
        bodies = pa.chunked_array([pc.struct_field(c, text) for c in table["doc"].chunks], pa.string())
        return table["block"][0].as_py(), table, ids, read_batch(bodies)

    def ask_anchors(table: pa.Table) -> pa.Table:
        number, _, _, batch = read(table)
        _, anchors, new = _anchors(batch, batch.hashes(), window)
        keys = np.unique(mix(anchors[new]))
        # The bits after those that name the part tell anchors apart well enough to find the shared ones.
        short = (keys << np.uint64(bits) >> np.uint64(32)).astype(np.uint32)
        return packed_table([(*own, number) for own in parts(keys, bits, short)], _PART | {"keys": pa.binary()} | _BLOCK)

    def find_shared(table: pa.Table) -> pa.Table:
        asked = unpacked(table["keys"], "u4")
        every = np.sort(np.concatenate(asked))
        twice = np.unique(every[1:][every[1:] == every[:-1]])
        flags = [np.packbits(_among(own, twice)).tobytes() for own in asked]
        return pa.table([table["part"], table["block"], pa.array(flags, pa.binary())], ["part", "block", "flags"])

    def ask_windows(table: pa.Table, replies: pa.Table) -> pa.Table:
        number, _, ids, batch = read(table)
        hashes = batch.hashes()
        starts, anchors, new = _anchors(batch, hashes, window)
        keys, place, count = np.unique(mix(anchors[new]), return_inverse=True, return_counts=True)
        edges, shared = part_edges(keys, bits), count > 1
        for part, flags in zip(replies["part"].to_pylist(), unpacked(replies["flags"], "u1")):
            low, high = edges[part], edges[part + 1]
            shared[low:high] |= np.unpackbits(flags, count=high - low).astype(bool)
        starts = starts[shared[place][np.cumsum(new) - 1]]
        keys, first = np.unique(window_hashes(hashes, window)[starts], return_index=True)
        starts = starts[first]
        checks = window_hashes(batch.hashes(seed=2), window)[starts].astype(np.uint32)
        own = ids[np.searchsorted(batch.first_word, starts, side="right") - 1]
        found = [(*packed, number) for packed in parts(keys, bits, keys, checks, own)]
        return packed_table(found, _PART | dict.fromkeys(("keys", "checks", "ids"), pa.binary()) | _BLOCK)

    def find_later(table: pa.Table) -> pa.Table:
        asked = unpacked(table["keys"], "u8")
        keys, checks, ids = np.concatenate(asked), *(np.concatenate(unpacked(table[name], kind)) for name, kind in (("checks", "u4"), ("ids", "i8")))
        order = np.lexsort((ids, checks, keys))
        new = np.ones(len(order), dtype=bool)
        new[1:] = (np.diff(keys[order]) != 0) | (np.diff(checks[order]) != 0)
        first = ids[order][np.flatnonzero(new)][np.cumsum(new) - 1]
        later = np.empty(len(order), dtype=bool)
        later[order] = ids[order] > first
        ends = np.cumsum([len(x) for x in asked]).tolist()
        found = [(number, own[later[end - len(own) : end]].tobytes()) for number, own, end in zip(table["block"].to_pylist(), asked, ends)]
        return packed_table([x for x in found if x[1]], _BLOCK | {"keys": pa.binary()})

    def cut(table: pa.Table, replies: pa.Table) -> pa.Table:
        _, table, ids, batch = read(table)
        starts = window_starts(batch, window)
        owner = np.searchsorted(batch.first_word, starts, side="right") - 1
        keys = window_hashes(batch.hashes(), window)[starts]
        distinct, first, place = np.unique(keys, return_index=True, return_inverse=True)
        elsewhere = _among(distinct, np.sort(np.concatenate([np.zeros(0, np.uint64), *unpacked(replies["keys"], "u8")])))
        repeated = (elsewhere[place] | (ids[owner] > ids[owner[first]][place])) & table["id"].is_valid().to_numpy()[owner]
        edges = np.zeros(len(batch.word_start) + 1, dtype=np.int64)
        edges[starts[repeated]] += 1
        edges[starts[repeated] + window] -= 1
        covered = np.cumsum(edges[:-1]) > 0
        removed = np.diff(np.append(0, np.cumsum(covered))[batch.first_word])
        kept = []
        for i, n in enumerate(removed.tolist()):
            words = batch.text(i).split()
            if n:
                words = [words[k] for k in np.flatnonzero(~covered[batch.first_word[i] : batch.first_word[i + 1]]).tolist()]
            kept.append(b" ".join(words).decode("utf-8", "replace"))
        columns = [table["doc"], pa.array(batch.words_per_doc, pa.int64()), pa.array(removed, pa.int64()), pa.array(kept, pa.string())]
        return pa.table(columns, ["doc", "n_words", "n_removed", "kept"])

    shared = blocks.applyInArrow(ask_anchors, "part int, keys binary, block int").groupBy("part").applyInArrow(find_shared, "part int, block int, flags binary")
    asked = blocks.cogroup(shared.groupBy("block")).applyInArrow(ask_windows, "part int, keys binary, checks binary, ids binary, block int")
    later = asked.groupBy("part").applyInArrow(find_later, "block int, keys binary")
    found = T.StructType([rows.schema["doc"], *T.StructType.fromDDL("n_words long, n_removed long, kept string")])
    return blocks.cogroup(later.groupBy("block")).applyInArrow(cut, found).select("doc.*", "n_words", "n_removed", "kept")


def _among(values: np.ndarray, ascending: np.ndarray) -> np.ndarray:
    """Which values an ascending array holds."""
    if not len(ascending):
        return np.zeros(len(values), dtype=bool)
    place = np.minimum(np.searchsorted(ascending, values), len(ascending) - 1)
    return ascending[place] == values
