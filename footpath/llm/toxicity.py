"""Toxicity scores from a support vector machine on a subsequence string kernel.

The kernel compares strings by the three-character subsequences they share,
each worth less the wider it is spread, so an insult still resembles itself with
characters left out, put in or changed.  A bounded set of landmark strings
(the Nystroem method) turns the kernel into features for a linear machine.  The
machine is trained on strings from labelled sentences and then folded into one
table of subsequence weights, which gives the same scores without evaluating
the kernel for every landmark.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field
from heapq import nlargest
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from footpath.llm.words import in_slices
from footpath.session import new_work_folder

#: Labelled rows of each class that the machine is fitted on, at most.
MAX_LABELLED = 6000
MAX_STRINGS = 3000
LANDMARKS = 600

DECAY = 0.6
SPAN = 6
CLASSES = 32
WIDTH = 24

#: A text is judged by its worst string and by the mean of this many.
WORST = 5

_REMEMBERED = 200_000
_SPELLED = re.compile(r"(?<!\w)(?:\w[^\w]{1,3}){3,}\w(?!\w)")


def sentence_strings(text: str | None) -> set[str]:
    """The distinct strings of a text's sentences: its words, and words spelled out letter by letter.

    A string longer than the machine reads at once is cut into overlapping parts.
    """
    text = (text or "").lower()
    strings = set(text.split())
    strings.update(re.sub(r"\W", "", spelled) for spelled in _SPELLED.findall(text))
    for long in [s for s in strings if len(s) > WIDTH]:
        strings.remove(long)
        strings.update(long[k : k + WIDTH] for k in range(0, len(long) - WIDTH // 2, WIDTH // 2))
    return strings


def _codes(strings: list[str]) -> np.ndarray:
    """Characters by class, behind a mark for the beginning; 0 stands after the end.

    A letter of a-z has a class of its own, all other characters share four.
    """
    width = max(map(len, strings))
    points = np.array(strings, dtype=f"<U{width}").view(np.uint32).reshape(len(strings), width)
    letter = (points >= 97) & (points <= 122)
    classes = np.where(letter, points - 96, np.where(points > 0, 27 + points % 4, 0))
    return np.column_stack([np.full(len(strings), CLASSES - 1), classes]).astype(np.int32)


def _subsequences(width: int) -> Iterator[tuple[int, int, int, float]]:
    for i in range(width - 2):
        for k in range(i + 2, min(i + SPAN, width)):
            for j in range(i + 1, k):
                yield i, j, k, DECAY ** (k - i + 1)


def _slots(codes: np.ndarray) -> Iterator[tuple[np.ndarray, float]]:
    """For each place of a subsequence, its number in every string and its weight; 0 beyond a string's end."""
    for i, j, k, weight in _subsequences(codes.shape[1]):
        yield np.where(codes[:, k] > 0, (codes[:, i] * CLASSES + codes[:, j]) * CLASSES + codes[:, k], 0), weight


def _norms(codes: np.ndarray) -> np.ndarray:
    """About the length of each string's feature vector: subsequences are told apart by 1,024 groups."""
    rows = np.arange(len(codes)) << 10
    total = np.zeros(len(codes) << 10)
    for slots, weight in _slots(codes):
        total[rows | slots * 40503 >> 5 & 1023] += weight * (slots > 0)
    return np.sqrt(np.maximum((total.reshape(-1, 1024) ** 2).sum(axis=1), DECAY**6))


def features(strings: list[str]) -> np.ndarray:
    """Subsequence weights of a few strings, one row each."""
    codes = _codes(strings)
    out = np.zeros((len(strings), CLASSES**3), dtype=np.float32)
    for slots, weight in _slots(codes):
        out[np.arange(len(strings)), slots] += weight
    out[:, 0] = 0
    return out / _norms(codes)[:, None]


def kernel(strings: list[str], landmarks: np.ndarray) -> np.ndarray:
    """Kernel of every string with every landmark, given as features."""
    codes = _codes(strings)
    by_slot = np.ascontiguousarray(landmarks.T)
    out = np.zeros((len(strings), len(landmarks)), dtype=np.float32)
    for slots, weight in _slots(codes):
        out += by_slot[slots] * np.float32(weight)
    return out / _norms(codes)[:, None]


@dataclass
class Machine:
    """Subsequence weights and a bias, and what turns a text's margins into a probability."""

    weights: np.ndarray
    bias: float
    calibration: np.ndarray = field(default_factory=lambda: np.array([1.0, 1.0, 0.0]))
    known: dict[str, float] = field(default_factory=dict)

    def margins(self, strings: list[str]) -> np.ndarray:
        """How toxic each string is: about 1 for an insult, -1 for a harmless one."""
        out = np.full(len(strings), self.bias)
        by_length = sorted(range(len(strings)), key=lambda n: len(strings[n]))
        for low in range(0, len(strings), 1024):
            rows = by_length[low : low + 1024]
            codes = _codes([strings[n] for n in rows])
            total = np.zeros(len(rows))
            for slots, weight in _slots(codes):
                total += weight * self.weights[slots]
            out[rows] += total / _norms(codes)
        return out

    def worst(self, texts: list[str | None]) -> np.ndarray:
        """The largest margin of each text's strings, and the mean of its ``WORST`` largest."""
        found = [sentence_strings(t) for t in texts]
        new = list(set().union(*found) - self.known.keys())
        if len(self.known) + len(new) > _REMEMBERED:
            self.known.clear()
            new = list(set().union(*found))
        if new:
            self.known.update(zip(new, self.margins(new).tolist()))
        largest = np.full((len(texts), WORST), self.bias)
        for row, own in zip(largest, found):
            top = nlargest(WORST, map(self.known.__getitem__, own))
            row[: len(top)] = top
        return np.column_stack([largest[:, 0], largest.mean(axis=1)])

    def probability(self, margins: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(margins @ self.calibration[:2] + self.calibration[2], -30, 30)))


def fit(toxic: list[str], clean: list[str]) -> Machine:
    """A linear machine with squared hinge loss on Nystroem features, folded into subsequence weights."""
    strings = toxic + clean
    target = np.array([1.0] * len(toxic) + [-1.0] * len(clean))
    balance = np.where(target > 0, len(strings) / 2 / len(toxic), len(strings) / 2 / len(clean))
    half = LANDMARKS // 2
    chosen = [*np.linspace(0, len(toxic) - 1, min(half, len(toxic))).astype(int), *(len(toxic) + np.linspace(0, len(clean) - 1, min(half, len(clean))).astype(int))]
    landmarks = features([strings[k] for k in chosen])
    values, vectors = np.linalg.eigh(landmarks @ landmarks.T)
    good = values > 1e-5 * values.max()
    root = vectors[:, good] / np.sqrt(values[good])
    x = np.column_stack([kernel(strings, landmarks) @ root, np.ones(len(strings))])
    w = np.zeros(x.shape[1])
    ridge = np.full(x.shape[1], 3e-5 * len(strings))
    ridge[-1] = 1e-6

    def loss(w: np.ndarray) -> float:
        return float(balance @ np.maximum(0, 1 - target * (x @ w)) ** 2 + ridge @ w**2)

    for _ in range(50):
        active = target * (x @ w) < 1
        scaled = x[active] * balance[active, None]
        step = np.linalg.solve(scaled.T @ x[active] + np.diag(ridge), scaled.T @ target[active]) - w
        now, size = loss(w), 1.0
        while loss(w + size * step) > now and size > 1e-4:
            size /= 2
        w = w + size * step
        if now - loss(w) <= 1e-5 * now:
            break
    return Machine(landmarks.T @ (root @ w[:-1]), float(w[-1]))


def _calibrate(machine: Machine, margins: np.ndarray, toxic: np.ndarray) -> None:
    """Logistic regression of the labels on the margins, by Newton steps with a small ridge."""
    x = np.column_stack([margins, np.ones(len(margins))])
    w = np.zeros(3)
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        w = w - np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + 1e-2 * np.eye(3), x.T @ (p - toxic) + 1e-2 * w)
    machine.calibration = w


def _sample(texts: DataFrame, labels: DataFrame, path: str) -> DataFrame:
    """At most ``MAX_LABELLED`` labelled texts of each class, chosen by the hash of their ids.

    Labels are chosen first, without their texts; so few are broadcast to where the texts are.
    """
    present = labels.join(texts.select("id"), "id", "left_semi")
    order = F.xxhash64("id")
    chosen = present.where("toxic = 1").orderBy(order).limit(MAX_LABELLED).unionAll(present.where("toxic = 0").orderBy(order).limit(MAX_LABELLED))
    texts.join(F.broadcast(chosen), "id").write.parquet(path)
    return texts.sparkSession.read.parquet(path)


def train(texts: DataFrame, labels: DataFrame) -> Machine | None:
    """Fit on a bounded sample of ``texts`` (id, body) with ``labels`` (id, toxic); none without rows of both classes.

    A label covers a whole text, so strings found in several toxic texts and in
    no clean one are the toxic examples, and the commonest strings of clean
    texts, with a spread of the others, the clean ones.
    """
    spark = texts.sparkSession
    path = new_work_folder(spark, "labelled-sample")
    sample = _sample(texts, labels, path)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for record in in_slices(batches):
            found: Counter[tuple[str, str, int]] = Counter()
            for body, label in zip(record.column(0).to_pylist(), record.column(1).to_pylist()):
                words = (body or "").lower().split()
                before = dict(zip(words, [""] + words))
                found.update((s, before.get(s, ""), label) for s in sentence_strings(body))
            strings, contexts, labels = zip(*found) if found else ((), (), ())
            yield pa.RecordBatch.from_arrays([pa.array(strings, pa.string()), pa.array(contexts, pa.string()), pa.array(labels, pa.int32()), pa.array(found.values(), pa.int64())], ["string", "context", "label", "n"])

    # Copies of one toxic text repeat its words behind the same words; an insult stands behind many.
    apart = sample.select("body", "toxic").mapInArrow(count, "string string, context string, label int, n long").groupBy("string", "context", "label").agg(F.sum("n").alias("n"))
    counts = apart.groupBy("string").agg(F.count_if(F.col("label") == 1).alias("toxic"), F.coalesce(F.sum(F.when(F.col("label") == 0, F.col("n"))), F.lit(0)).alias("clean")).where("length(string) >= 3")
    counts.write.parquet(f"{path}-strings")
    counts = spark.read.parquet(f"{path}-strings")
    n = {r.toxic: r["count"] for r in sample.groupBy("toxic").count().collect()}
    if len(n) < 2:
        return None
    # Chance puts a string of clean texts into this many toxic ones, and no clean one, once in a million.
    least = max(2, math.ceil(6 / -math.log10(n[1] / (n[0] + n[1]))))
    suspects = counts.where("clean = 0").orderBy(F.desc("toxic"), "string").limit(MAX_STRINGS).collect()
    toxic = [r.string for r in suspects if r.toxic >= least] or [r.string for r in suspects[:20]]
    common = counts.where("clean > 0").orderBy(F.desc("clean"), "string").limit(MAX_STRINGS // 2)
    spread = counts.where("clean > 0").orderBy(F.xxhash64("string")).limit(MAX_STRINGS)
    clean = sorted({r.string for r in common.unionAll(spread).collect()}, key=lambda s: crc32(s.encode()))
    if not toxic or not clean:
        return None
    machine = fit(toxic, clean)

    # Once more with the clean strings that the first machine finds worst.
    first = spark.sparkContext.broadcast(machine)

    def margin(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for record in batches:
            yield pa.RecordBatch.from_arrays([record.column(0), pa.array(first.value.margins(record.column(0).to_pylist()))], ["string", "margin"])

    hard = counts.where("clean > 0").select("string").mapInArrow(margin, "string string, margin double").orderBy(F.desc("margin"), "string").limit(MAX_STRINGS // 2)
    machine = fit(toxic, sorted({*clean, *(r.string for r in hard.collect())}, key=lambda s: crc32(s.encode())))
    shared = spark.sparkContext.broadcast(machine)

    def worst(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for record in in_slices(batches):
            found = shared.value.worst(record.column(0).to_pylist())
            yield pa.RecordBatch.from_arrays([pa.array(found[:, 0]), pa.array(found[:, 1]), record.column(1)], ["first", "mean", "toxic"])

    margins = sample.select("body", F.col("toxic").cast("double")).mapInArrow(worst, "first double, mean double, toxic double").toArrow()
    _calibrate(machine, np.column_stack([margins["first"].to_numpy(), margins["mean"].to_numpy()]), margins["toxic"].to_numpy())
    machine.known.clear()
    return machine


def toxicity_scores(docs: DataFrame, labels: DataFrame, doc_id: str = "doc_id", text: str = "text", toxic: str = "toxic") -> DataFrame:
    """Score every text from 0 to 1, learning from ``labels`` (doc_id, toxic).

    Returns (id, score, predicted); a text is predicted toxic from a score of
    0.5.  A text is as toxic as its worst string, so length does not dilute an
    insult; a null or empty text has the score of a harmless string.  Rows with
    another label than 0 or 1 teach nothing.  Without labels of both classes
    every score is 0.
    """
    texts = docs.select(F.col(doc_id).cast("long").alias("id"), F.col(text).cast("string").alias("body"))
    known = labels.select(F.col(doc_id).cast("long").alias("id"), F.col(toxic).cast("int").alias("toxic")).where("toxic in (0, 1)")
    shared = docs.sparkSession.sparkContext.broadcast(train(texts, known))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        machine = shared.value
        for record in in_slices(batches):
            found = machine.probability(machine.worst(record.column(1).to_pylist())) if machine else np.zeros(len(record.column(0)))
            yield pa.RecordBatch.from_arrays([record.column(0), pa.array(found), pa.array((found >= 0.5).astype(np.int32))], ["id", "score", "predicted"])

    return texts.mapInArrow(score, "id long, score double, predicted int")
