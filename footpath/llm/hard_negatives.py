"""Hard negatives for contrastive training, by Fagin's threshold algorithm.

For each anchor the operator finds its nearest rows of the same label (positives)
and, for each positive, the nearest rows of other labels that score a little below it.
Scores are exact inner products of whole numbers.

Rows are dealt into blocks of bounded size.  A block keeps one list of its rows
for each dimension, sorted by that component.  An anchor reads all lists at once,
from the large end where its own component is positive and from the small end
where it is negative, and scores each row the first time it meets it.  No row
further down can beat the threshold, the anchor's product with the components just
read.  The search ends when the threshold lies below everything still wanted.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from footpath.session import new_work_folder

#: Components of a block of rows, and of a chunk of anchors, that one task holds.
BLOCK_CELLS = 1 << 19
#: Whole-number components beyond this size count as this size, so that scores fit 64 bits.
LARGEST = 1 << 24
_FIRST_DEPTH = 16
_FOUND = "anchor_id long, window int, id long, score long"


class SortedLists:
    """A block of rows with one sorted list for each dimension."""

    def __init__(self, ids: np.ndarray, labels: np.ndarray, vectors: np.ndarray):
        self.ids, self.labels = ids, labels
        # Floating point is exact, and faster, while sums stay below 2**53.
        peak = float(np.abs(vectors).max(initial=0))
        self.vectors = vectors.astype(np.float64) if peak * LARGEST * vectors.shape[1] < 2**53 else vectors
        columns = np.ascontiguousarray(self.vectors.T)
        self.order = np.argsort(columns, axis=1).astype(np.int32)
        self.values = np.take_along_axis(columns, self.order, axis=1)

    def search(self, anchor: np.ndarray, allowed: np.ndarray, windows: list[tuple[int, int]], k: int) -> list[tuple[np.ndarray, np.ndarray]]:
        """For each window of scores (low, high), the places and scores of the ``k`` best allowed rows in it."""
        n = len(self.ids)
        anchor = anchor.astype(self.vectors.dtype)
        falling, rising = np.flatnonzero(anchor > 0), np.flatnonzero(anchor < 0)
        best = [(np.zeros(0, np.int64), np.zeros(0, np.int64))] * len(windows)
        seen = np.zeros(n, dtype=bool)
        depth, stop = 0, _FIRST_DEPTH
        if not len(falling) and not len(rising):
            stop = n
        while depth < n:
            stop = min(stop, n)
            fresh = np.full(n, stop == n)
            fresh[self.order[falling, n - stop : n - depth]] = True
            fresh[self.order[rising, depth:stop]] = True
            fresh &= ~seen
            seen |= fresh
            new = np.flatnonzero(fresh & allowed)
            scores = (self.vectors[new] @ anchor).astype(np.int64)
            best = [self._merge(kept, new, scores, window, k) for kept, window in zip(best, windows)]
            threshold = self.values[falling, n - stop] @ anchor[falling] + self.values[rising, stop - 1] @ anchor[rising]
            if seen.all() or all(threshold < (kept[-1] if len(kept) == k else low) or threshold < low for (_, kept), (low, _) in zip(best, windows)):
                break
            depth, stop = stop, 2 * stop
        return best

    def _merge(self, kept: tuple[np.ndarray, np.ndarray], new: np.ndarray, scores: np.ndarray, window: tuple[int, int], k: int) -> tuple[np.ndarray, np.ndarray]:
        low, high = window
        if len(kept[1]) == k:
            low = max(low, kept[1][-1])
        inside = (scores >= low) & (scores <= high)
        if not inside.any():
            return kept
        new, scores = new[inside], scores[inside]
        if len(scores) > k:
            near = scores >= np.partition(scores, -k)[-k]
            new, scores = new[near], scores[near]
        new, scores = np.append(kept[0], new), np.append(kept[1], scores)
        first = np.lexsort((self.ids[new], -scores))[:k]
        return new[first], scores[first]


def _matrix(column: pa.ChunkedArray, width: int) -> np.ndarray:
    """Vectors as rows of one matrix, filled up with zeros."""
    lengths = pc.list_value_length(column).to_numpy()
    out = np.zeros((len(lengths), width), dtype=np.int64)
    out[np.arange(width) < lengths[:, None]] = pc.list_flatten(column).to_numpy()
    return out


def _width(column: pa.ChunkedArray) -> int:
    return pc.max(pc.list_value_length(column)).as_py() or 0


def _nearest(rows: DataFrame, requests: DataFrame, blocks: int, chunks: int, same_label: bool, k: int) -> DataFrame:
    """The ``k`` best rows for each window of each anchor: (anchor_id, window, id, score, rank).

    ``rows`` has (id, label, vector); ``requests`` has the same columns and ``windows``,
    an array of (window, low, high).  Every block of rows meets every chunk of
    anchors once; each pair is a task's work of bounded size.
    """

    def search(own: pa.Table, anchors: pa.Table) -> pa.Table:
        found: list[tuple] = []
        if own.num_rows and anchors.num_rows:
            width = max(_width(own["vector"]), _width(anchors["vector"]))
            lists = SortedLists(own["id"].to_numpy(), own["label"].to_numpy(), _matrix(own["vector"], width))
            for anchor, label, vector, windows in zip(*(anchors[c].to_pylist() for c in ("id", "label")), _matrix(anchors["vector"], width), anchors["windows"].to_pylist()):
                allowed = (lists.labels == label) == same_label
                allowed &= lists.ids != anchor
                best = lists.search(vector, allowed, [(w["low"], w["high"]) for w in windows], k)
                for window, (places, scores) in zip(windows, best):
                    found += [(anchor, window["window"], i, s) for i, s in zip(lists.ids[places].tolist(), scores.tolist())]
        columns = list(zip(*found)) or [()] * 4
        return pa.table([pa.array(c, t) for c, t in zip(columns, (pa.int64(), pa.int32(), pa.int64(), pa.int64()))], ["anchor_id", "window", "id", "score"])

    def numbers(n: int):
        return F.explode(F.sequence(F.lit(0), F.lit(n - 1)))

    def part(n: int):
        return F.pmod(F.xxhash64("id"), F.lit(n)).cast("int")

    dealt = rows.select("id", "label", "vector", part(blocks).alias("block"), numbers(chunks).alias("chunk"))
    asked = requests.select("id", "label", "vector", "windows", part(chunks).alias("chunk"), numbers(blocks).alias("block"))
    found = dealt.groupBy("block", "chunk").cogroup(asked.groupBy("block", "chunk")).applyInArrow(search, _FOUND)
    order = Window.partitionBy("anchor_id", "window").orderBy(F.desc("score"), "id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def mine_hard_negatives(
    vectors: DataFrame,
    is_anchor: str,
    vec_id: str = "vec_id",
    vector: str = "embedding",
    label: str = "label",
    scale: int = 256,
    positives: int = 5,
    negatives: int = 5,
    lowest_percent: int = 80,
) -> DataFrame:
    """The best-scoring rows of other labels just below each positive of each anchor.

    ``is_anchor`` is an SQL condition on ``id``.  Each component x counts as
    floor(scale * x).  An anchor's positives are its ``positives`` best rows of the same
    label; a positive's negatives are the ``negatives`` best rows of other labels with
    a score between ``lowest_percent`` % of the positive's and the positive's own.  Equal
    scores are in the order of ids.

    Returns (anchor_id, positive_id, rank, negative_id, positive_score,
    negative_score).  Rows with a null id, label or vector, or with a null or non-finite
    component, take no part.  Of rows that share an id, the one with the smallest label,
    then vector, counts.  Shorter vectors are filled up with zeros.
    """
    spark = vectors.sparkSession
    whole = F.transform(F.col(vector), lambda x: F.greatest(F.lit(-LARGEST), F.least(F.lit(LARGEST), F.floor(x.cast("double") * scale))).cast("int"))
    finite = F.forall(F.col(vector), lambda x: x.isNotNull() & (F.abs(x.cast("double")) < float("inf")))
    usable = vectors.where(F.col(vec_id).isNotNull() & F.col(label).isNotNull() & F.col(vector).isNotNull() & finite)
    rows = usable.select(F.col(vec_id).cast("long").alias("id"), F.struct(F.col(label).cast("long").alias("label"), whole.alias("vector")).alias("row"))
    folder = new_work_folder(spark, "hard-negatives")
    rows.groupBy("id").agg(F.min("row").alias("row")).select("id", "row.*").write.parquet(f"{folder}/rows")
    rows, anchors = (spark.read.parquet(f"{folder}/rows") for _ in range(2))
    anchors = anchors.where(is_anchor)
    n, n_anchors, width = rows.agg(F.count("*"), F.count_if(F.expr(is_anchor)), F.coalesce(F.max(F.size("vector")), F.lit(1))).first()
    blocks, chunks = (max(1, -(-count * width // BLOCK_CELLS)) for count in (n, n_anchors))

    whole_range = F.array(F.struct(F.lit(0).alias("window"), F.lit(-(1 << 62)).alias("low"), F.lit(1 << 62).alias("high")))
    nearest = _nearest(rows, anchors.withColumn("windows", whole_range), blocks, chunks, True, positives)
    nearest.select("anchor_id", F.col("rank").alias("window"), F.col("id").alias("positive_id"), F.col("score").alias("positive_score")).write.parquet(f"{folder}/positives")
    found = spark.read.parquet(f"{folder}/positives")

    # A negative score has nothing between 80 % of it and itself.
    low = F.expr(f"({lowest_percent} * positive_score + 99) div 100")
    wanted = found.where("positive_score >= 0").groupBy("anchor_id").agg(F.collect_list(F.struct("window", low.alias("low"), F.col("positive_score").alias("high"))).alias("windows"))
    requests = anchors.join(wanted, anchors["id"] == wanted["anchor_id"]).drop("anchor_id")
    negative = _nearest(rows, requests, blocks, chunks, False, negatives)
    return negative.join(found, ["anchor_id", "window"]).select(
        "anchor_id", "positive_id", "rank", F.col("id").alias("negative_id"), "positive_score", F.col("score").alias("negative_score")
    )
