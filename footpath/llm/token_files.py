"""Token-id files: documents as frequency-ranked ids in a byte-aligned code.

An id is written as its rank by frequency in the corpus, in one to four bytes.
The lengths stand apart from the data, four to a control byte, so a reader
finds every value with one table lookup and no bit shifting.  A token-file
folder holds two Parquet tables:

* ``documents``: one row a document, in ascending id order: ``shard``, ``doc_id``,
  ``first_token`` (tokens before it in its shard), ``n_tokens``, ``control``, ``data``;
* ``ranks``: the token id of every rank.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from footpath.llm.tokenizer import WordIds, load, met_words, split_plain
from footpath.llm.words import in_slices
from footpath.session import new_work_folder

#: For each control byte, the lengths of its four values; the first value has the lowest bits.
LENGTHS = (np.arange(256)[:, None] >> np.array([0, 2, 4, 6]) & 3).astype(np.uint8) + 1

_PLACES = np.arange(4, dtype=np.uint8)

#: For each control byte, which bytes of its four values are written.
WRITTEN = (_PLACES < LENGTHS[:, :, None]).reshape(256, 16)


def pack(values: np.ndarray) -> tuple[bytes, bytes]:
    """Control bytes and data bytes of 32-bit values."""
    values = np.ascontiguousarray(values, dtype="<u4")
    extra = (values > 0xFF).astype(np.uint8) + (values > 0xFFFF) + (values > 0xFFFFFF)
    padded = np.zeros(-(-len(values) // 4) * 4, dtype=np.uint8)
    padded[: len(values)] = extra
    control = (padded.reshape(-1, 4) << np.array([0, 2, 4, 6], dtype=np.uint8)).sum(axis=1, dtype=np.uint8)
    return control.tobytes(), values.view(np.uint8).reshape(-1, 4)[_PLACES <= extra[:, None]].tobytes()


def unpack(control: bytes, data: bytes, n: int) -> np.ndarray:
    """The ``n`` values of :func:`pack`."""
    values = np.zeros(4 * n, dtype=np.uint8)
    values[WRITTEN[np.frombuffer(control, np.uint8)].reshape(-1)[: 4 * n]] = np.frombuffer(data, np.uint8)
    return values.view("<u4")


def lay_out(pool: np.ndarray, bounds: np.ndarray, places: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The runs of ``pool`` that ``places`` names, one after the other, and the bounds of each; ``bounds`` are those in ``pool``."""
    length = np.diff(bounds)[places]
    ends = np.append(0, np.cumsum(length))
    # A value's place in the pool is its run's start there plus its own rank in the run.
    return pool[np.arange(ends[-1]) + np.repeat(bounds[places] - ends[:-1], length)], ends


def bounds_of(lists: pa.ListArray) -> np.ndarray:
    """Where each list begins and ends among the values of all."""
    return np.append(0, np.cumsum(lists.value_lengths().to_numpy()))


def place_ids(texts: pa.Array, ids: WordIds) -> tuple[np.ndarray, np.ndarray]:
    """The ids of all texts, and where each text's begin; every distinct part of a distinct word is looked up once."""
    words = pc.ascii_split_whitespace(pc.fill_null(texts, ""))
    coded = words.flatten().dictionary_encode()
    parts = split_plain(coded.dictionary, ids)
    coded_parts = parts.flatten().dictionary_encode()
    own = [ids[p] for p in coded_parts.dictionary.to_numpy(zero_copy_only=False).tolist()]
    pool, ends = np.frombuffer(b"".join(own), "<u4"), np.cumsum([0] + [len(x) // 4 for x in own])
    pool, ends = lay_out(pool, ends, coded_parts.indices.to_numpy())
    tokens, ends = lay_out(pool, ends[bounds_of(parts)], coded.indices.to_numpy())
    return tokens, ends[bounds_of(words)]


def write_token_files(docs: DataFrame, path: str, definition: str, end_id: int, doc_id: str = "doc_id", text: str = "text") -> None:
    """Encode every text with a white-space-separated vocabulary and write its ids to ``path``.

    ``definition`` is the tokenizer's JSON.  Its words must not depend on the
    spaces around them, as in vocabularies that drop white space.  Every
    document ends with ``end_id``; a null text has that id alone.  Documents
    with equal or null ids are kept, in any order among themselves.
    """
    spark = docs.sparkSession
    folder = new_work_folder(spark, "tokens")
    shared = spark.sparkContext.broadcast(definition)
    size = max(load(definition).get_vocab_size(), end_id + 1)
    narrow = "<u2" if size <= 1 << 16 else "<u4"
    end = np.array([end_id], dtype=narrow).tobytes()

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids = met_words(shared.value)
        for record in in_slices(batches, 3000):
            tokens, bounds = place_ids(record.column(1), ids)
            tokens = tokens.astype(narrow)
            found = [tokens[low:high].tobytes() + end for low, high in zip(bounds[:-1].tolist(), bounds[1:].tolist())]
            yield pa.RecordBatch.from_arrays([record.column(0), pa.array(found, pa.binary())], ["doc_id", "ids"])

    encoded = docs.select(F.col(doc_id).cast("long"), F.col(text)).mapInArrow(encode, "doc_id long, ids binary")
    encoded.write.option("compression", "zstd").parquet(f"{folder}/ids")
    encoded = spark.read.parquet(f"{folder}/ids")

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(size, dtype=np.int64)
        for record in in_slices(batches):
            total += np.bincount(np.frombuffer(b"".join(record.column(0).to_pylist()), narrow), minlength=size)
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(size)), pa.array(total)], ["id", "n"])

    counts = {r["id"]: r.n for r in encoded.select("ids").mapInArrow(count, "id long, n long").groupBy("id").agg(F.sum("n").alias("n")).collect()}
    by_rank = np.array(sorted(range(size), key=lambda i: (-counts.get(i, 0), i)))
    rank = np.empty(size, dtype=np.uint32)
    rank[by_rank] = np.arange(size)
    ranks = spark.sparkContext.broadcast(rank)
    spark.createDataFrame(pa.table({"rank": np.arange(size), "id": by_rank})).write.parquet(f"{path}/ranks")

    def code(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shard, before = TaskContext.get().partitionId(), 0
        for record in batches:
            own = [np.frombuffer(x.as_buffer(), narrow) for x in record.column(1)]
            packed = [pack(ranks.value[x]) for x in own]
            n = np.array([len(x) for x in own], dtype=np.int64)
            first = before + np.cumsum(n) - n
            before += int(n.sum())
            columns = [pa.array(np.full(len(n), shard)), record.column(0), pa.array(first), pa.array(n), pa.array([c for c, _ in packed], pa.binary()), pa.array([d for _, d in packed], pa.binary())]
            yield pa.RecordBatch.from_arrays(columns, ["shard", "doc_id", "first_token", "n_tokens", "control", "data"])

    # Spark computes what it deals out by range twice, first to find the ranges; so ids are packed after that.
    ordered = encoded.repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    ordered.mapInArrow(code, "shard long, doc_id long, first_token long, n_tokens long, control binary, data binary").write.parquet(f"{path}/documents")


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """(doc_id, start, n_tokens, ids) of every document; ``start`` counts the tokens of all documents before it.

    ``ids`` are little-endian unsigned 32-bit numbers.
    """
    stored = spark.read.parquet(f"{path}/documents")
    table = spark.read.parquet(f"{path}/ranks").orderBy("rank").toArrow()
    by_rank = spark.sparkContext.broadcast(table["id"].to_numpy().astype("<u4"))
    totals = sorted(stored.groupBy("shard").agg(F.sum("n_tokens")).collect())
    before = np.cumsum([0] + [n for _, n in totals])
    bases = {shard: int(n) for (shard, _), n in zip(totals, before)}

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for record in batches:
            shard, doc_id, first, n_tokens, control, data = record.columns
            start = [bases[s] + f for s, f in zip(shard.to_pylist(), first.to_pylist())]
            ids = [by_rank.value[unpack(c.as_buffer(), d.as_buffer(), n)].tobytes() for c, d, n in zip(control, data, n_tokens.to_pylist())]
            yield pa.RecordBatch.from_arrays([doc_id, pa.array(start, pa.int64()), n_tokens, pa.array(ids, pa.binary())], ["doc_id", "start", "n_tokens", "ids"])

    schema = T.StructType([T.StructField("doc_id", T.LongType()), T.StructField("start", T.LongType()), T.StructField("n_tokens", T.LongType()), T.StructField("ids", T.BinaryType())])
    return stored.select("shard", "doc_id", "first_token", "n_tokens", "control", "data").mapInArrow(decode, schema)
