"""Ranked lexical search: the best documents for each query by weighted term counts.

A query's score for a document is the inner product of the query's set of terms with
the document's sparse vector, which holds each term's weight times its damped count.
Scores are sums of whole numbers and exact.

Every task puts its documents into ball trees.  A node knows the centroid of its
documents and the radius around it, so the score of any document below is at most

    centroid . query + sqrt(terms that occur below the node) * radius

A search opens the node with the highest bound first, scores the documents of leaves,
and ends when no bound reaches the lowest score it still keeps.  Documents never move
between tasks; each task returns only its best ones.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from footpath.llm.words import Batch, in_slices, read_batch
from footpath.session import new_work_folder

LEAF_DOCUMENTS = 64
TREE_DOCUMENTS = 4096
#: Bytes of query text that every worker holds at a time; more queries are searched in turn.
QUERY_BYTES = 1 << 20

_LAST_ID = (1 << 63) - 1
#: Share by which distances are widened, far above the rounding errors of their sums.
_SLACK = 1e-9

# A term is a run of ASCII letters and digits and of all characters beyond ASCII.
_TERM_BYTES = np.full(256, ord(" "), dtype=np.uint8)
_TERM_BYTES[128:] = np.arange(128, 256)
for _first, _last in ("09", "AZ", "az"):
    _TERM_BYTES[ord(_first) : ord(_last) + 1] = np.arange(ord(_first), ord(_last) + 1)


def read_terms(column: pa.Array) -> Batch:
    """The terms of a batch of texts; everything between them counts as space."""
    column = column.cast(pa.large_binary())
    validity, offsets, data = column.buffers()
    if data is not None:
        data = pa.py_buffer(_TERM_BYTES[np.frombuffer(data, np.uint8)])
    return read_batch(pa.Array.from_buffers(pa.large_binary(), len(column), [validity, offsets, data], offset=column.offset))


@dataclass
class Documents:
    """Sparse vectors of documents: those of document ``i`` are at ``start[i]:start[i + 1]``."""

    ids: np.ndarray
    start: np.ndarray
    terms: np.ndarray
    values: np.ndarray

    def take(self, rows: np.ndarray) -> Documents:
        sizes = np.diff(self.start)[rows]
        start = np.append(0, np.cumsum(sizes))
        at = np.arange(start[-1]) + np.repeat(self.start[rows] - start[:-1], sizes)
        return Documents(self.ids[rows], start, self.terms[at], self.values[at])

    def dot(self, dense: np.ndarray) -> np.ndarray:
        """The inner product of each document, none of which is empty, with a dense vector."""
        return np.add.reduceat(self.values * dense[self.terms], self.start[:-1])


class BallTree:
    """A balanced tree of documents; children of node ``i`` are ``2 * i + 1`` and ``2 * i + 2``."""

    def __init__(self, documents: Documents, n_terms: int):
        self.n_terms = n_terms
        self.leaves: dict[int, Documents] = {}
        self.radius: dict[int, float] = {}
        centroids: dict[int, np.ndarray] = {}
        waiting = [(0, documents)]
        while waiting:
            node, own = waiting.pop()
            centre = np.bincount(own.terms, own.values, minlength=n_terms) / len(own.ids)
            squares = np.add.reduceat(own.values.astype(np.float64) ** 2, own.start[:-1])
            from_centre = self._distances(own, squares, centre)
            centroids[node], self.radius[node] = centre, float(np.sqrt(from_centre.max()))
            if len(own.ids) <= LEAF_DOCUMENTS:
                self.leaves[node] = own
                continue
            # The farthest document from the centre and the farthest from that one are the poles.
            one = self._distances(own, squares, self._dense(own, int(from_centre.argmax())))
            other = self._distances(own, squares, self._dense(own, int(one.argmax())))
            order = np.argsort(one - other, kind="stable")
            middle = len(order) // 2
            waiting += [(2 * node + 1, own.take(np.sort(order[:middle]))), (2 * node + 2, own.take(np.sort(order[middle:])))]
        self.nodes = {node: place for place, node in enumerate(centroids)}
        self.by_term = np.array(list(centroids.values())).T.copy()
        self.radii = np.array(list(self.radius.values()))

    def _dense(self, own: Documents, row: int) -> np.ndarray:
        part = slice(own.start[row], own.start[row + 1])
        return np.bincount(own.terms[part], own.values[part], minlength=self.n_terms)

    @staticmethod
    def _distances(own: Documents, squares: np.ndarray, point: np.ndarray) -> np.ndarray:
        """Squared distances to a point, rounded up."""
        length = point @ point
        return np.maximum(squares - 2 * own.dot(point) + length, 0) + _SLACK * (squares + length)

    def search(self, query: np.ndarray, best: Best) -> int:
        """Add the documents that score high enough to ``best``; returns the number of leaves read."""
        means = self.by_term[query]
        bounds = ((means.sum(axis=0) + np.sqrt((means > 0).sum(axis=0)) * self.radii) * (1 + _SLACK)).tolist()
        wanted = np.zeros(self.n_terms, dtype=np.int64)
        wanted[query] = 1
        waiting = [(-bounds[0], 0)]
        read = 0
        while waiting and -waiting[0][0] >= best.least:
            _, node = heapq.heappop(waiting)
            if node in self.leaves:
                leaf = self.leaves[node]
                best.add(leaf.ids, leaf.dot(wanted))
                read += 1
            else:
                for child in (2 * node + 1, 2 * node + 2):
                    heapq.heappush(waiting, (-bounds[self.nodes[child]], child))
        return read


class Best:
    """The ``k`` highest scores above 0 so far; of equal ones those with the smallest ids."""

    def __init__(self, k: int):
        self.k, self.least = k, 1
        self.ids = self.scores = np.zeros(0, dtype=np.int64)

    def add(self, ids: np.ndarray, scores: np.ndarray) -> None:
        high = scores >= self.least
        if high.any():
            ids, scores = np.append(self.ids, ids[high]), np.append(self.scores, scores[high])
            first = np.lexsort((ids, -scores))[: self.k]
            self.ids, self.scores = ids[first], scores[first]
            if len(first) == self.k:
                self.least = int(self.scores[-1])


def _query_parts(queries: DataFrame) -> Iterator[list[tuple[int, str]]]:
    """The queries in parts of at most ``QUERY_BYTES`` of text, or of one query."""
    parts = 1
    while True:
        part = F.pmod(F.xxhash64("id"), F.lit(parts))
        sizes = queries.groupBy(part.alias("part")).agg(F.sum(F.octet_length("text")).alias("bytes"), F.count_distinct("id").alias("n"))
        if sizes.where((F.col("bytes") > QUERY_BYTES) & (F.col("n") > 1)).isEmpty():
            break
        parts *= 2
    for number in range(parts):
        yield [tuple(row) for row in queries.where(part == number).collect()]


def search_documents(documents: DataFrame, queries: DataFrame, k: int = 10, doc_id: str = "doc_id", text: str = "text", query_id: str = "item_id", query_text: str = "text") -> DataFrame:
    """The ``k`` highest-scoring documents of each query: (item_id, rank, doc_id, score).

    With N documents that have a term, L terms in all of them, and df documents that
    hold a term, the term weighs floor(1000 * ln((2 N + 2) / (2 df + 1))).  A document of n
    terms with tf occurrences of it adds the weight times 10**9 tf div (1000 tf + 8 m), where
    m = 10 + 90 n N div L.  Equal scores are in the order of document ids, and documents
    that score 0 are left out.

    Texts that are null or have no term match nothing.  Rows that share a query id are one
    query with the terms of all of them, and queries without an id are left out.
    Every row of ``documents`` is a document of its own, also if it shares an id; a
    null id comes after all others.  Without queries or documents there are no rows.
    """
    spark = documents.sparkSession
    folder = new_work_folder(spark, "lexical-search")
    docs = documents.select(F.coalesce(F.col(doc_id).cast("long"), F.lit(_LAST_ID)).alias("doc_id"), F.col(text).alias("text"))
    asked = queries.select(F.col(query_id).cast("long").alias("id"), F.col(query_text).alias("text")).where("id is not null and text is not null")
    schema = "item_id long, doc_id long, score long"
    for number, part in enumerate(_query_parts(asked)):
        _search_part(docs, part, k, f"{folder}/terms-{number}").write.parquet(f"{folder}/found/part={number}")
    spark.createDataFrame([], schema).write.parquet(f"{folder}/found/part=-1")
    order = Window.partitionBy("item_id").orderBy(F.desc("score"), "doc_id")
    found = spark.read.schema(schema).parquet(f"{folder}/found").withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
    return found.select("item_id", "rank", F.when(F.col("doc_id") != _LAST_ID, F.col("doc_id")).alias("doc_id"), "score")


def _search_part(docs: DataFrame, queries: list[tuple[int, str]], k: int, folder: str) -> DataFrame:
    spark = docs.sparkSession
    batch = read_terms(pa.array([text for _, text in queries], pa.string()))
    vocabulary, term = np.unique(batch.hashes(fold_case=True), return_inverse=True)
    item = np.array([i for i, _ in queries], dtype=np.int64)[batch.doc_of_word()]
    asked = {int(i): np.unique(term[item == i]) for i in np.unique(item)}
    shared = spark.sparkContext.broadcast((vocabulary, asked))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """The number of terms of each document, and the counts of those that a query has."""
        vocabulary, _ = shared.value
        for record in in_slices(batches):
            own = read_terms(record.column(1))
            hashes = own.hashes(fold_case=True)
            place = np.minimum(np.searchsorted(vocabulary, hashes), max(len(vocabulary) - 1, 0))
            known = np.flatnonzero(vocabulary[place] == hashes) if len(vocabulary) else np.zeros(0, np.int64)
            cells, times = np.unique(own.doc_of_word()[known] * len(vocabulary) + place[known], return_counts=True)
            row, found = np.divmod(cells, max(len(vocabulary), 1))
            offsets = pa.array(np.searchsorted(row, np.arange(record.num_rows + 1)).astype(np.int32))
            terms, counts = (pa.ListArray.from_arrays(offsets, pa.array(x.astype(np.int32))) for x in (found, times))
            yield pa.RecordBatch.from_arrays([record.column(0), pa.array(own.words_per_doc), terms, counts], ["doc_id", "n", "terms", "counts"])

    docs.mapInArrow(count, "doc_id long, n long, terms array<int>, counts array<int>").write.parquet(folder)
    counted = spark.read.parquet(folder)
    n_docs, n_terms = counted.agg(F.count_if(F.col("n") > 0), F.coalesce(F.sum("n"), F.lit(0))).first()
    frequency = np.zeros(len(vocabulary))
    # One row for each term of the queries at hand.
    for found, n in counted.select(F.explode("terms").alias("term")).groupBy("term").count().collect():
        frequency[found] = n
    weights = np.floor(1000 * np.log((2 * n_docs + 2) / (2 * frequency + 1))).astype(np.int64)
    weighted = spark.sparkContext.broadcast(weights)

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        (_, asked), weights = shared.value, weighted.value
        best = {item: Best(k) for item in asked}
        for record in in_slices(batches, TREE_DOCUMENTS):
            doc_id, n, terms, counts = record.columns
            sizes = terms.value_lengths().to_numpy()
            terms, counts = (x.flatten().to_numpy().astype(np.int64) for x in (terms, counts))
            damping = np.repeat(8 * (10 + 90 * n.to_numpy() * n_docs // n_terms), sizes) if len(terms) else counts
            values = weights[terms] * (10**9 * counts // (1000 * counts + damping))
            filled = np.flatnonzero(sizes)
            if len(filled):
                own = Documents(doc_id.to_numpy()[filled], np.append(0, np.cumsum(sizes[filled])), terms, values)
                tree = BallTree(own, len(weights))
                for item, query in asked.items():
                    tree.search(query, best[item])
        rows = [(item, found.ids, found.scores) for item, found in best.items()]
        items = np.repeat(np.array([i for i, _, _ in rows], dtype=np.int64), [len(ids) for _, ids, _ in rows])
        columns = [items, *(np.concatenate([np.zeros(0, np.int64), *x]) for x in ([r[1] for r in rows], [r[2] for r in rows]))]
        yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], ["item_id", "doc_id", "score"])

    return counted.mapInArrow(search, "item_id long, doc_id long, score long")
