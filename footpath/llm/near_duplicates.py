"""Near-duplicate documents: a self-join on the Jaccard similarity of word shingles.

Documents with equal shingle sets are one vertex.  The others are ordered by a
merged sketch of how common each shingle is, rare ones first, and a prefix of
that order is indexed.  In a prefix, a rare shingle is a key by itself and
common shingles are keys only in combinations of two or three, for which the
prefix is extended.  Two sets that are similar enough always share a key:

* at most ``n - least_overlap`` shingles of a set of ``n`` are missing from a
  similar set, so a prefix of one more shares a shingle with it;
* a key class that needs ``k`` shingles loses one key chance for each of its
  first ``k - 1`` shingles, which the extension makes up for.

Keys held by nearly the same documents, as those of one group of copies are,
are merged first, so a pair is proposed a few times and not once for each key.
Sharing a key only proposes a pair; the exact similarity decides it.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from footpath.llm.key_parts import packed_table, part_bits, parts, text_bytes, unpacked
from footpath.llm.sketch import merged_sketch, sketch_bits
from footpath.llm.words import Batch, mix, read_batch, shingle_sets
from footpath.session import new_work_folder

SHINGLE = 5
PERCENT = 80

#: Estimated numbers of documents from which a shingle counts as shared, common and very common.
SHARED, COMMON, VERY_COMMON = 2, 32, 1024

_SMALL_SET = 20
_LEADER_ROUNDS = 3
_PARITY_WORDS = 4
_PARITY = [f"p{k}" for k in range(_PARITY_WORDS)]


def _sets(batch: Batch) -> list[np.ndarray]:
    return shingle_sets(batch, batch.hashes(fold_case=True), SHINGLE)


def size_classes(n: int) -> tuple[int, int]:
    """Two classes of set sizes; any two sets that can link have one in common."""
    own = int(np.log(n) / np.log(100 / PERCENT + 0.001))
    return own, own + 1


def set_keys(shingles: np.ndarray, levels: np.ndarray) -> np.ndarray:
    """The index keys of one set, from its shingles and how common each is (0 to 3)."""
    n = len(shingles)
    need = n - -(-n * PERCENT // 100) + 1
    if np.count_nonzero(levels == 0) >= need:
        return shingles[:0]
    order = np.lexsort((shingles, levels))
    shingles, levels = shingles[order], levels[order]
    rare = int(np.searchsorted(levels, 2))
    single = shingles[: min(rare, need)]
    keys = [single[levels[: len(single)] == 1]]
    if rare < need:
        common, level, missing = shingles[rare:], levels[rare:], need - rare
        for size in size_classes(n):
            keys.append(_combined_keys(common, level, missing, size))
    return np.concatenate(keys)


def _combined_keys(common: np.ndarray, level: np.ndarray, missing: int, size: int) -> np.ndarray:
    """Keys of two or three common shingles each, for one class of set sizes."""
    salt = np.uint64(size)
    smallest = (100 / PERCENT + 0.001) ** (size - 1)
    if smallest < _SMALL_SET:
        return mix(common[:missing] + salt)
    groups = int(smallest / 8)
    members: dict[tuple[int, int], list[int]] = {}
    for shingle, k, group in zip(common.tolist(), level.tolist(), (common % np.uint64(groups)).tolist()):
        own = members.setdefault((k, group), [])
        own.append(shingle)
        missing -= len(own) >= k
        if not missing:
            break
    pairs = np.array([c for (k, _), own in members.items() if k == 2 for c in combinations(own, 2)], dtype=np.uint64).reshape(-1, 2)
    triples = np.array([c for (k, _), own in members.items() if k == 3 for c in combinations(own, 3)], dtype=np.uint64).reshape(-1, 3)
    return np.concatenate([mix(mix(x[:, 0] + salt) * np.uint64(3) + x[:, 1:].sum(axis=1, dtype=np.uint64)) for x in (pairs, triples)])


def parity(shingles: np.ndarray) -> np.ndarray:
    """A bitmap with a bit for each of 256 shingle classes: whether the set holds an odd number of the class.

    Two bitmaps differ in at most as many bits as the sets differ in shingles.
    """
    odd = np.bincount((shingles & np.uint64(64 * _PARITY_WORDS - 1)).astype(np.int64), minlength=64 * _PARITY_WORDS) & 1
    return np.packbits(odd.astype(np.uint8)).view(np.int64)


def _may_link(a: str, b: str) -> Column:
    """False only for documents whose sets differ in more shingles than a link allows."""
    differing = sum((F.bit_count(F.col(a)[p].bitwiseXOR(F.col(b)[p])) for p in _PARITY), F.lit(0))
    return (100 + PERCENT) * differing <= (100 - PERCENT) * (F.col(a)["n"] + F.col(b)["n"])


def _describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for record in batches:
        sets = _sets(read_batch(record.column(1)))
        sums = [[int(mix(s ^ np.uint64(seed)).sum(dtype=np.uint64)) for s in sets] for seed in (1, 2)]
        odd = np.array([parity(s) for s in sets], dtype=np.int64).reshape(-1, _PARITY_WORDS)
        yield pa.RecordBatch.from_arrays(
            [record.column(0), pa.array([len(s) for s in sets], pa.int64())]
            + [pa.array(np.array(x, dtype=np.uint64).view(np.int64)) for x in sums]
            + [pa.array(column) for column in odd.T.copy()],
            ["id", "n_shingles", "f1", "f2", *_PARITY],
        )


def _shared_keys(table: pa.Table) -> pa.Table:
    """(id, key) of the keys that two documents or more hold, from the packed keys of one part."""
    keys, ids = (np.concatenate(unpacked(table[name], kind)) for name, kind in (("keys", "i8"), ("ids", "i8")))
    order = np.argsort(keys)
    keys, ids = keys[order], ids[order]
    same = np.concatenate([[False], keys[1:] == keys[:-1], [False]])
    shared = same[1:] | same[:-1]
    return pa.table([ids[shared], keys[shared]], ["id", "key"])


def _verify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for record in batches:
        left, right = (_sets(read_batch(record.column(k))) for k in (2, 3))
        linked = []
        for a, b in zip(left, right):
            shared = len(np.intersect1d(a, b, assume_unique=True))
            linked.append(100 * shared >= PERCENT * (len(a) + len(b) - shared))
        keep = pa.array(linked, pa.bool_())
        yield pa.RecordBatch.from_arrays([record.column(0).filter(keep), record.column(1).filter(keep)], ["a", "b"])


def components(links: DataFrame, folder: str) -> DataFrame:
    """(id, component) of every id in ``links`` (a, b); a component is named by its smallest id.

    Each step takes the smallest label among an id's neighbours and then the
    label of that label, so long chains shorten quickly.
    """
    spark = links.sparkSession
    edges = links.select("a", "b").union(links.select(F.col("b"), F.col("a")))
    labels = edges.groupBy(F.col("a").alias("id")).agg(F.least(F.min("b"), F.first("a")).alias("component"))
    step = 0
    while True:
        labels.write.parquet(f"{folder}/{step}")
        labels = spark.read.parquet(f"{folder}/{step}")
        near = edges.join(labels.select(F.col("id").alias("b"), "component"), "b").groupBy(F.col("a").alias("id")).agg(F.min("component").alias("near"))
        lower = labels.join(near, "id").select("id", "component", F.least("component", "near").alias("near"))
        if lower.where("near < component").isEmpty():
            return labels
        onward = labels.select(F.col("id").alias("near"), F.col("component").alias("next"))
        labels = lower.join(onward, "near").select("id", F.least("near", "next").alias("component"))
        step += 1


def near_duplicate_components(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", max_sketch_bits: int = 27) -> DataFrame:
    """The near-duplicate component of every document.

    Two documents link when the Jaccard similarity of their sets of distinct
    five-word shingles (A-Z read as a-z) is at least 0.8; a text with fewer
    words is one shingle.  Returns (id, n_shingles, component_id) for each row,
    ``component_id`` being the smallest id reachable by links.  A null or blank
    text has no shingles and is its own component; a null id has a null one.
    """
    spark = docs.sparkSession
    folder = new_work_folder(spark, "near-duplicates")
    texts = docs.select(F.col(doc_id).cast("long").alias("id"), F.col(text).cast("binary").alias("body"))

    texts.mapInArrow(_describe, "id long, n_shingles long, f1 long, f2 long, " + ", ".join(f"{p} long" for p in _PARITY)).write.parquet(f"{folder}/described")
    described = spark.read.parquet(f"{folder}/described")
    vertex = described.where("n_shingles > 0").groupBy("f1", "f2").agg(F.min("id").alias("vertex"), F.min("n_shingles").alias("n"), *(F.min(p).alias(p) for p in _PARITY))
    texts.join(vertex.select(F.col("vertex").alias("id")), "id").dropDuplicates(["id"]).write.parquet(f"{folder}/texts")
    unique = spark.read.parquet(f"{folder}/texts")

    size = text_bytes(unique, "body")
    bits = sketch_bits(size, max_sketch_bits)
    # Shingles that share a cell add up; in a full sketch that alone must not make a shingle common.
    others = 2 * int(size / 6) >> bits
    sketch = merged_sketch(unique, "body", lambda batch: np.concatenate([*_sets(batch), np.zeros(0, np.uint64)]), bits, 1, (SHARED, COMMON + others, VERY_COMMON + others))

    def index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for record in batches:
            sets = _sets(read_batch(record.column(1)))
            levels = sketch.levels(np.concatenate([*sets, np.zeros(0, np.uint64)]))
            ends = np.cumsum([len(s) for s in sets])
            keys = [np.unique(set_keys(s, levels[end - len(s) : end])) for s, end in zip(sets, ends)]
            ids = np.repeat(record.column(0).to_numpy(), [len(k) for k in keys])
            keys = np.concatenate([*keys, np.zeros(0, np.uint64)])
            order = np.argsort(keys)
            yield from packed_table(list(parts(keys[order], n_part_bits, keys[order], ids[order])), {"part": pa.int32(), "keys": pa.binary(), "ids": pa.binary()}).to_batches()

    n_part_bits = part_bits(size)
    packed = unique.mapInArrow(index, "part int, keys binary, ids binary")
    packed.groupBy("part").applyInArrow(_shared_keys, "id long, key long").write.parquet(f"{folder}/index")
    sketch.release()
    links = _links(spark.read.parquet(f"{folder}/index"), vertex.select(F.col("vertex").alias("id"), "n", *_PARITY), unique, folder)

    merged = components(links, f"{folder}/components")
    roots = vertex.join(merged.withColumnRenamed("id", "vertex"), "vertex", "left").select("f1", "f2", F.coalesce("component", "vertex").alias("component_id"))
    return described.join(roots, ["f1", "f2"], "left").select("id", "n_shingles", F.when(F.col("n_shingles") > 0, F.col("component_id")).otherwise(F.col("id")).alias("component_id"))


def _merged_keys(index: DataFrame) -> DataFrame:
    """(key, id, size) with one key for all keys whose documents are nearly the same.

    Keys merge when two random orders of the documents put the same ones first.
    Documents that shared a key still do.  Keys of a single document are left out.
    """
    first = [F.min(F.xxhash64("id", F.lit(order))).alias(f"first{order}") for order in (1, 2)]
    groups = index.groupBy("key").agg(F.count("*").alias("size"), *first).where("size > 1")
    return index.join(groups, "key").groupBy(F.xxhash64("first1", "first2").alias("key"), "id").agg(F.sum("size").alias("size"))


def _links(index: DataFrame, sets: DataFrame, texts: DataFrame, folder: str) -> DataFrame:
    """Links that connect everything that similar pairs connect, without testing all pairs.

    Documents under one key are first held against one leader, over a few
    rounds with other leaders.  Only pairs that share a key and are still in
    different components are then tested, all of them.
    """
    spark = index.sparkSession
    bodies = texts.select("id", "body")
    _merged_keys(index).write.parquet(f"{folder}/merged")
    index = spark.read.parquet(f"{folder}/merged")
    centre = index.groupBy("id").agg(F.sum("size").alias("weight")).join(sets, "id").select("id", "weight", F.struct("id", "n", *_PARITY).alias("doc"))
    index = index.drop("size").join(centre, "id")
    index.write.parquet(f"{folder}/shared")
    index = spark.read.parquet(f"{folder}/shared")
    links = labels = None
    for step in range(_LEADER_ROUNDS + 1):
        own = index.withColumn("component", F.col("id")) if labels is None else index.join(labels, "id", "left").withColumn("component", F.coalesce("component", "id"))
        # The first leader is the document that shares most; later ones are any others.
        rank = F.struct((F.col("weight") if step == 0 else F.xxhash64("id", F.lit(step))).alias("rank"), "doc")
        parts = own.groupBy("key", "component").agg(F.max(rank).alias("leader"), F.count("*").alias("n"))
        chosen = parts.groupBy("key").agg(F.max(F.struct("n", "leader", "component")).alias("top"), F.count("*").alias("n_parts")).where("n_parts > 1")
        chosen = chosen.select("key", F.col("top.leader.doc").alias("leader"), F.col("top.component").alias("largest"))
        open_keys = own.join(chosen, "key").where("component != largest")
        if step < _LEADER_ROUNDS:
            pairs = open_keys.select(F.col("leader").alias("x"), F.col("doc").alias("y")).where(_may_link("x", "y"))
        else:
            others = own.select("key", F.col("doc").alias("y"), F.col("component").alias("other"))
            left = open_keys.select(F.col("key").alias("own_key"), F.col("doc").alias("x"), "component")
            pairs = left.join(others, (F.col("own_key") == F.col("key")) & (F.col("component") != F.col("other")) & _may_link("x", "y"))
        pairs = pairs.select(F.col("x.id").alias("x"), F.col("y.id").alias("y"))
        pairs = pairs.select(F.least("x", "y").alias("a"), F.greatest("x", "y").alias("b")).distinct()
        both = pairs.join(bodies.withColumnRenamed("id", "a").withColumnRenamed("body", "left"), "a").join(bodies.withColumnRenamed("id", "b").withColumnRenamed("body", "right"), "b")
        both.select("a", "b", "left", "right").mapInArrow(_verify, "a long, b long").write.parquet(f"{folder}/links/step={step}")
        links = spark.read.schema("a long, b long").parquet(*[f"{folder}/links/step={k}" for k in range(step + 1)])
        if step < _LEADER_ROUNDS:
            labels = components(links, f"{folder}/labels-{step}")
    return links
