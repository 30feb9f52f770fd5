"""Language-model scores of documents, by context-tree weighting over bytes.

Every byte is eight binary decisions.  A decision is predicted in the contexts
of the last 0 to ``DEPTH`` bytes by Krichevsky-Trofimov estimates, and the
estimates of all depths are mixed with the weights that the training text gives
them.  Counting runs over all texts; the tree is weighted, and every distinct
byte in its context scored, context byte by context byte, in parallel.  A
unigram word model is scored beside it.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from footpath.llm.budget import least_count
from footpath.llm.words import in_slices, read_batch
from footpath.session import new_work_folder

DEPTH = 5

#: Contexts are weighed together that end in the same bytes, this many.
GROUP_BYTES = 2

#: Largest numbers of frequent codes and words held by every task; rarer ones are looked up by a join.
MAX_FREQUENT_CODES = 2_000_000
MAX_FREQUENT_WORDS = 1_000_000

_END = b"\0"
_BEFORE = b"\n" * DEPTH
_END_WORD = 0


def coded_bytes(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Every byte of the texts with its context, and how many each text has.

    A code holds the byte in its low eight bits and the context above, the last
    byte first.  A text begins after line feeds and ends with a zero byte, which
    is predicted too.
    """
    data = np.frombuffer(_BEFORE + (_END + _BEFORE).join(texts) + _END, dtype=np.uint8)
    codes = data[DEPTH:].astype(np.uint64)
    for back in range(1, DEPTH + 1):
        codes |= data[DEPTH - back : len(data) - back].astype(np.uint64) << np.uint64(8 * back)
    sizes = np.array([len(t) + 1 for t in texts], dtype=np.int64)
    starts = np.cumsum(sizes + DEPTH) - sizes - DEPTH
    if len(texts) > 1:
        inside = np.ones(len(codes), dtype=bool)
        for back in range(1, DEPTH + 1):
            inside[starts[1:] - back] = False
        codes = codes[inside]
    return codes, sizes


def plain_text(body: bytes | None) -> bytes:
    """The text that both models score: its words, A-Z read as a-z, between single spaces."""
    return b" ".join((body or b"").lower().split())


def _log_estimate(zeros: np.ndarray, ones: np.ndarray) -> np.ndarray:
    """Log probability that Krichevsky-Trofimov estimates give a sequence with these counts."""
    def log_gamma(x):
        return np.fromiter(map(math.lgamma, x.tolist()), np.float64, len(x))

    return log_gamma(zeros + 0.5) + log_gamma(ones + 0.5) - log_gamma(zeros + ones + 1) - math.log(math.pi)


def _decisions(codes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The eight decisions of each code: the bits decided before (after a leading 1), and the bit."""
    byte = (codes & np.uint64(255)).astype(np.int64)
    before = np.stack([1 << k | byte >> (8 - k) for k in range(8)])
    return before, np.stack([byte >> (7 - k) & 1 for k in range(8)])


def _weigh_nodes(total: np.ndarray, ones: np.ndarray, split: np.ndarray | None) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The weight of stopping at each node, its probability of a one, and its log weighted probability.

    ``split`` is the log weighted probability of all nodes below it.  A node
    that the training text never reaches has no probability of a one (NaN).
    """
    estimate = _log_estimate(total - ones, ones)
    one = np.where(total > 0, (ones + 0.5) / (total + 1), np.nan)
    if split is None:
        return np.ones(len(total)), one, estimate
    weighted = np.logaddexp(estimate, split) - math.log(2)
    return np.exp(estimate - weighted - math.log(2)), one, weighted


def _mix(below: np.ndarray, stop: np.ndarray, one: np.ndarray) -> np.ndarray:
    """Probabilities of a one at nodes, given those below them; unknown contexts leave it to the estimate above."""
    return np.where(np.isnan(below), one, stop * one + (1 - stop) * below)


def weigh_contexts(codes: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Weigh all contexts that end in the same ``GROUP_BYTES`` bytes.

    Returns the keys, counts, counted ones and log weighted probabilities of
    the group's shallowest nodes, and for each code the probabilities of a one
    that these nodes give its eight decisions.  Codes may have a count of 0.
    """
    before, bits = _decisions(codes)
    keys = ((codes >> np.uint64(8)).astype(np.int64) << 8 | before).reshape(-1)
    total = np.broadcast_to(counts, bits.shape).reshape(-1).astype(np.float64)
    ones = total * bits.reshape(-1)
    node = np.arange(len(keys))
    predicted = np.full(len(keys), np.nan)
    weighted = None
    for depth in range(DEPTH, GROUP_BYTES - 1, -1):
        keys, parent = np.unique(keys & ((1 << 8 * (depth + 1)) - 1), return_inverse=True)
        split = None if weighted is None else np.bincount(parent, weighted, len(keys))
        total, ones = (np.bincount(parent, x, len(keys)) for x in (total, ones))
        stop, one, weighted = _weigh_nodes(total, ones, split)
        node = parent[node]
        predicted = _mix(predicted, stop[node], one[node])
    return keys, total, ones, weighted, predicted.reshape(bits.shape)


def weigh_roots(keys: np.ndarray, sums: np.ndarray) -> list[tuple[np.ndarray, np.ndarray]]:
    """Weights and probabilities of the nodes above all groups, deepest first, each by its key.

    ``sums`` holds the counts, counted ones and log weighted probabilities of
    the groups' nodes, added up for each of ``keys``.
    """
    nodes = np.zeros((3, 256**GROUP_BYTES))
    nodes[:, keys] = sums
    levels = []
    for depth in range(GROUP_BYTES - 1, -1, -1):
        stop, one, weighted = _weigh_nodes(*nodes)
        levels.append((stop, one))
        if depth:
            # The byte that this depth adds is the highest of the key.
            nodes = np.stack([nodes[0], nodes[1], weighted]).reshape(3, 256, -1).sum(axis=1)
    return levels


def _log_probability(codes: np.ndarray, predicted: np.ndarray, levels: list[tuple[np.ndarray, np.ndarray]]) -> np.ndarray:
    """Log10 probability of each coded byte, from what its group's nodes predict."""
    before, bits = _decisions(codes)
    keys = (codes >> np.uint64(8)).astype(np.int64) << 8 | before
    for stop, one in levels:
        at = keys & (len(one) - 1)
        predicted = _mix(predicted, stop[at], one[at])
    predicted = np.where(np.isnan(predicted), 0.5, predicted)
    return np.log10(np.where(bits == 1, predicted, 1 - predicted)).sum(axis=0)


def context_group(code: str) -> Column:
    """The group in which the contexts of a code are weighed."""
    return F.shiftright(code, 8).bitwiseAND(256**GROUP_BYTES - 1)


def score_codes(texts: DataFrame, folder: str) -> DataFrame:
    """(code, n, score) of every distinct coded byte of ``texts``: how often it occurs, and its log10 probability.

    ``texts`` has a binary column ``body`` and a column ``training``, which
    says whether the tree learns from the text.
    """
    spark = texts.sparkSession

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for record in in_slices(batches):
            for learned in (True, False):
                bodies = [plain_text(x) for x, training in zip(*(c.to_pylist() for c in record.columns)) if bool(training) == learned]
                if bodies:
                    found, counts = np.unique(coded_bytes(bodies)[0], return_counts=True)
                    yield pa.RecordBatch.from_arrays([pa.array(found.view(np.int64)), pa.array(counts), pa.array(counts * learned)], ["code", "n", "learned"])

    def weigh(table: pa.Table) -> pa.Table:
        keys, total, ones, weighted, predicted = weigh_contexts(table["code"].to_numpy().view(np.uint64), table["learned"].to_numpy())
        lists = pa.ListArray.from_arrays(pa.array(np.arange(0, predicted.size + 1, 8, dtype=np.int32)), pa.array(predicted.T.reshape(-1)))
        codes = pa.table({"code": table["code"], "n": table["n"], "predicted": lists})
        return pa.concat_tables([codes, pa.table({"key": keys, "total": total, "ones": ones, "weighted": weighted})], promote_options="default")

    codes = texts.select("body", "training").mapInArrow(count, "code long, n long, learned long").groupBy("code").agg(F.sum("n").alias("n"), F.sum("learned").alias("learned"))
    weighed = codes.groupBy(context_group("code").alias("group")).applyInArrow(weigh, "code long, n long, predicted array<double>, key long, total double, ones double, weighted double")
    weighed.write.parquet(f"{folder}/contexts")
    weighed = spark.read.parquet(f"{folder}/contexts")

    # The nodes above the groups are few, whatever the corpus.
    key = F.col("key").bitwiseAND(256**GROUP_BYTES - 1)
    sums = weighed.where("key is not null").groupBy(key.alias("key")).agg(*(F.sum(c).alias(c) for c in ("total", "ones", "weighted"))).toArrow()
    levels = spark.sparkContext.broadcast(weigh_roots(sums["key"].to_numpy(), np.stack([sums[c].to_numpy() for c in ("total", "ones", "weighted")])))

    def finish(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for record in batches:
            own = record.column(0).to_numpy().view(np.uint64)
            predicted = record.column(2).flatten().to_numpy(zero_copy_only=False).reshape(-1, 8).T
            yield pa.RecordBatch.from_arrays([record.column(0), record.column(1), pa.array(_log_probability(own, predicted, levels.value))], ["code", "n", "score"])

    weighed.where("code is not null").select("code", "n", "predicted").mapInArrow(finish, "code long, n long, score double").write.parquet(f"{folder}/codes")
    return spark.read.parquet(f"{folder}/codes")


def _word_counts(texts: DataFrame) -> DataFrame:
    """(word, n) over all texts; the end of a text is counted as a word of its own."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for record in batches:
            words, counts = np.unique(read_batch(record.column(0)).hashes(fold_case=True), return_counts=True)
            columns = np.append(words.view(np.int64), _END_WORD), np.append(counts, len(record.column(0)))
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["word", "n"])

    return texts.mapInArrow(count, "word long, n long").where("n > 0").groupBy("word").agg(F.sum("n").alias("n"))


def _known_scores(texts: list[bytes], codes: np.ndarray, scores: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Each text's summed scores of the given codes and its number of codes; then all other codes, and whose they are."""
    own, sizes = coded_bytes(texts)
    found, slot = np.unique(own, return_inverse=True)
    at = np.minimum(np.searchsorted(codes, found), max(len(codes) - 1, 0))
    known = codes[at] == found if len(codes) else np.zeros(len(found), dtype=bool)
    values = np.where(known, scores[at], 0) if len(codes) else np.zeros(len(found))
    rare = np.flatnonzero(~known[slot])
    ends = np.cumsum(sizes)
    return np.add.reduceat(values[slot], ends - sizes), sizes, own[rare], np.searchsorted(ends, rare, side="right")


def language_model_scores(docs: DataFrame, training: str, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Score every text with both models, trained on the rows where ``training`` holds.

    Returns (id, n_tokens, n_known, train_tokens, base_score, score,
    bits_per_byte) for each distinct id.  Tokens are the words, A-Z read as
    a-z, and one end.  A null text counts as empty.  Without training text the
    tree gives every byte the same probability.  ``bits_per_byte`` is the code
    length that the tree gives the words and single spaces between them.
    """
    spark = docs.sparkSession
    folder = new_work_folder(spark, "language-model")
    texts = docs.select(F.col(doc_id).cast("long").alias("id"), F.coalesce(F.col(text).cast("binary"), F.lit(b"")).alias("body"), F.expr(training).alias("training"))
    train = texts.where("training").select("body")

    codes = score_codes(texts, folder)
    table = codes.where(F.col("n") >= least_count(codes, "n", MAX_FREQUENT_CODES)).select("code", "score").toArrow().sort_by("code")
    frequent_codes = spark.sparkContext.broadcast((table["code"].to_numpy().view(np.uint64), table["score"].to_numpy()))
    _word_counts(train).write.parquet(f"{folder}/words")
    counts = spark.read.parquet(f"{folder}/words")
    n_all, n_distinct = counts.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("*")).first()
    base = math.log10(n_all + 0.5 * (n_distinct + 1))
    table = counts.where(F.col("n") >= least_count(counts, "n", MAX_FREQUENT_WORDS)).toArrow().sort_by("word")
    frequent_words = spark.sparkContext.broadcast((table["word"].to_numpy(), table["n"].to_numpy()))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words, often = frequent_words.value
        for record in in_slices(batches):
            ids = record.column(0)
            scores, sizes, rare_codes, code_owner = _known_scores([plain_text(x) for x in record.column(1).to_pylist()], *frequent_codes.value)
            batch = read_batch(record.column(1))
            found = np.insert(batch.hashes(fold_case=True).view(np.int64), batch.first_word[1:], _END_WORD)
            owner = np.repeat(np.arange(len(ids)), batch.words_per_doc + 1)
            at = np.minimum(np.searchsorted(words, found), max(len(words) - 1, 0))
            known = words[at] == found if len(words) else np.zeros(len(found), dtype=bool)
            logs = np.bincount(owner[known], np.log10(often[at[known]] + 0.5), len(ids)) if known.any() else np.zeros(len(ids))
            # One row for each document, then one for each of its rarer words and codes.
            rows = [len(ids), int((~known).sum()), len(rare_codes)]
            kind = np.repeat(np.arange(3), rows)
            none = np.zeros(rows[1] + rows[2])
            columns = [
                ids.take(pa.array(np.concatenate([np.arange(len(ids)), owner[~known], code_owner]))),
                pa.array(np.concatenate([np.zeros(rows[0], np.int64), found[~known], np.zeros(rows[2], np.int64)]), mask=kind != 1),
                pa.array(np.concatenate([np.zeros(rows[0] + rows[1], np.int64), rare_codes.view(np.int64)]), mask=kind != 2),
                pa.array(np.append(batch.words_per_doc + 1, none).astype(np.int64)),
                pa.array(np.append(np.bincount(owner[known], minlength=len(ids)), none).astype(np.int64)),
                pa.array(np.append(logs, none)),
                pa.array(np.append(scores, none)),
                pa.array(np.append(sizes - 1, none).astype(np.int64)),
            ]
            yield pa.RecordBatch.from_arrays(columns, ["id", "word", "code", *sums])

    sums = ["n_tokens", "n_known", "logs", "score", "n_bytes"]
    parts = texts.select("id", "body").mapInArrow(score, "id long, word long, code long, n_tokens long, n_known long, logs double, score double, n_bytes long")
    parts.write.parquet(f"{folder}/parts")
    parts = spark.read.parquet(f"{folder}/parts")
    whole = parts.where("word is null and code is null").select("id", *sums)
    rare_words = parts.where("word is not null").select("id", "word").join(counts, "word", "left").select("id", F.when(F.col("n") > 0, 1).otherwise(0).cast("long").alias("n_known"), F.log10(F.coalesce("n", F.lit(0)) + 0.5).alias("logs"))
    rare_codes = parts.where("code is not null").select("id", "code").join(codes, "code").select("id", "score")
    total = whole.unionByName(rare_words, allowMissingColumns=True).unionByName(rare_codes, allowMissingColumns=True).groupBy("id").agg(*(F.sum(c).alias(c) for c in sums))
    return total.select(
        "id",
        "n_tokens",
        "n_known",
        F.lit(n_all).cast("long").alias("train_tokens"),
        (F.col("logs") - F.col("n_tokens") * base).alias("base_score"),
        "score",
        (-F.col("score") / math.log10(2) / F.greatest("n_bytes", F.lit(1))).alias("bits_per_byte"),
    )
