"""Quality rules: how far a document's make-up diverges from its language's.

Two histograms describe a document: its characters by class and its words by
common word.  Language references hold the same histograms, added up over every
document of the language.  A document is rejected when it is far from every
reference by Jensen-Shannon distance (0 for equal histograms, 1 for disjoint
ones), or when it breaks a plain rule on length or repetition.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from footpath.llm.words import Batch, in_slices, read_batch, window_hashes, window_starts

MIN_WORDS = 50
MAX_REPEATED_PERCENT = 50
REPEAT_WINDOW = 3
SYMBOLS = b"#*$%&|<>"

#: Largest distances of a kept document, and the shortest texts that are held to them.
MAX_CHARACTER_DISTANCE = 0.30
MAX_WORD_DISTANCE = 0.38
MIN_WORDS_COMPARED = 60
MIN_CHARACTERS_COMPARED = 300

#: A word is common in a language when it makes up at least this share of its words.
COMMON_SHARE = 0.005

CLASSES = ("lower", "upper", "digit", "space", "sentence", "symbol", "other_ascii", "beyond_ascii")


def _class_table() -> np.ndarray:
    table = np.full(256, CLASSES.index("other_ascii"), dtype=np.uint8)
    table[128:] = CLASSES.index("beyond_ascii")
    for name, chars in (
        ("lower", bytes(range(97, 123))),
        ("upper", bytes(range(65, 91))),
        ("digit", b"0123456789"),
        ("space", b" \t\n\v\f\r"),
        ("sentence", b".,;:!?'\"()-"),
        ("symbol", SYMBOLS),
    ):
        table[list(chars)] = CLASSES.index(name)
    return table


_CLASS = _class_table()
_CONTINUATION = (np.arange(256) & 0xC0) == 0x80


def character_histograms(batch: Batch) -> np.ndarray:
    """Characters of each class in each document; a character beyond ASCII counts once."""
    out = np.zeros((len(batch.bounds) - 1, len(CLASSES)), dtype=np.int64)
    for i, (low, high) in enumerate(zip(batch.bounds[:-1].tolist(), batch.bounds[1:].tolist())):
        own = batch.data[low:high]
        out[i] = np.bincount(_CLASS[own], minlength=len(CLASSES))
        out[i, -1] -= np.count_nonzero(_CONTINUATION[own]) if out[i, -1] else 0
    return out


def jensen_shannon(counts: np.ndarray, reference: np.ndarray) -> np.ndarray:
    """Distance of each row of counts from a reference histogram; an empty row has distance 0."""
    total = counts.sum(axis=1, keepdims=True)
    p = counts / np.maximum(total, 1)
    q = reference / max(reference.sum(), 1)
    middle = (p + q) / 2
    with np.errstate(divide="ignore", invalid="ignore"):
        parts = np.where(p > 0, p * np.log2(p / middle), 0) + np.where(q > 0, q * np.log2(q / middle), 0)
    return np.where(total[:, 0] > 0, np.sqrt(np.maximum(parts.sum(axis=1) / 2, 0)), 0.0)


@dataclass
class Reference:
    """One language: characters by class, and its common words with their counts (the rest last)."""

    lang: str
    characters: np.ndarray
    words: np.ndarray
    word_counts: np.ndarray


def language_references(docs: DataFrame, text: str, lang: str) -> list[Reference]:
    """Add up both histograms over all documents of each language.

    Every word is counted over the whole language before the common ones are
    chosen, so references do not depend on how rows are dealt to tasks.
    Documents without a language or a text add nothing.
    """

    def partial(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for record in in_slices(batches, 5000):
            found: dict[str, list[tuple[np.ndarray, np.ndarray, np.ndarray]]] = {}
            for part in in_slices([record]):
                langs = part.column(0).to_pylist()
                batch = read_batch(part.column(1))
                hashes, classes = batch.hashes(fold_case=True), character_histograms(batch)
                for name in set(langs):
                    mine = np.array([x == name for x in langs])
                    found.setdefault(name, []).append((*np.unique(hashes[np.repeat(mine, batch.words_per_doc)], return_counts=True), classes[mine].sum(axis=0)))
            for name, own in found.items():
                words, places = np.unique(np.concatenate([w for w, _, _ in own]), return_inverse=True)
                counts = np.bincount(places, np.concatenate([n for _, n, _ in own])).astype(np.int64)
                own = sum(c for _, _, c in own)
                kinds = ["word"] * len(words) + ["words"] + ["class"] * len(own)
                items = np.concatenate([words.view(np.int64), [0], np.arange(len(own))])
                yield pa.RecordBatch.from_arrays([pa.array([name] * len(kinds)), pa.array(kinds), pa.array(items), pa.array(np.concatenate([counts, [counts.sum()], own]))], ["lang", "kind", "item", "n"])

    known = docs.where(F.col(lang).isNotNull() & F.col(text).isNotNull()).select(F.col(lang).cast("string"), F.col(text).cast("binary"))
    sums = known.mapInArrow(partial, "lang string, kind string, item long, n long").groupBy("lang", "kind", "item").agg(F.sum("n").alias("n"))
    totals = sums.where("kind = 'words'").select("lang", F.col("n").alias("all_words"))
    rows = sums.join(totals, "lang").where(f"kind = 'class' or (kind = 'word' and n >= {COMMON_SHARE} * all_words)").collect()
    found = []
    for name in sorted({r.lang for r in rows}):
        classes = {r["item"]: r.n for r in rows if r.lang == name and r.kind == "class"}
        words = sorted((np.uint64(r["item"] & (1 << 64) - 1), r.n) for r in rows if r.lang == name and r.kind == "word")
        rest = next(r.all_words for r in rows if r.lang == name) - sum(n for _, n in words)
        found.append(Reference(name, np.array([classes[k] for k in range(len(CLASSES))]), np.array([w for w, _ in words], dtype=np.uint64), np.array([*(n for _, n in words), rest])))
    return found


def base_counts(batch: Batch, hashes: np.ndarray) -> dict[str, np.ndarray]:
    """Length, symbols, repeated lines and repeated words of each document."""
    n_docs = len(batch.bounds) - 1
    starts = window_starts(batch, REPEAT_WINDOW)
    owner = np.searchsorted(batch.first_word, starts, side="right") - 1
    windows = window_hashes(hashes, REPEAT_WINDOW)[starts]
    covered = np.zeros(len(hashes), dtype=bool)
    edges = np.searchsorted(owner, np.arange(n_docs + 1))
    word_chars, n_symbols, n_dup_lines = (np.zeros(n_docs, dtype=np.int64) for _ in range(3))
    for i in range(n_docs):
        own = windows[edges[i] : edges[i + 1]]
        order = np.argsort(own)
        same = own[order[1:]] == own[order[:-1]]
        for side in (order[1:][same], order[:-1][same]):
            for k in range(REPEAT_WINDOW):
                covered[starts[edges[i] + side] + k] = True
        text = batch.text(i)
        word_chars[i] = len(b"".join(text.split()).decode("utf-8", "replace"))
        n_symbols[i] = len(text) - len(text.translate(None, SYMBOLS))
        lines = Counter(line for line in text.split(b"\n") if line and not line.isspace())
        n_dup_lines[i] = lines.total() - len(lines)
    repeated = np.append(0, np.cumsum(covered))[batch.first_word]
    return {"n_words": batch.words_per_doc, "word_chars": word_chars, "n_symbols": n_symbols, "n_dup_lines": n_dup_lines, "n_repeat_words": np.diff(repeated)}


def distances(batch: Batch, folded: np.ndarray, references: list[Reference]) -> tuple[np.ndarray, np.ndarray]:
    """Distances of each document's characters and words from the language whose words are nearest."""
    n_docs = len(batch.bounds) - 1
    characters = character_histograms(batch)
    best = np.full((2, n_docs), np.inf)
    docs = batch.doc_of_word()
    for reference in references:
        slot = np.minimum(np.searchsorted(reference.words, folded), max(len(reference.words) - 1, 0))
        common = reference.words[slot] == folded if len(reference.words) else np.zeros(len(folded), dtype=bool)
        width = len(reference.word_counts)
        counts = np.bincount(docs * width + np.where(common, slot, width - 1), minlength=n_docs * width).reshape(n_docs, width)
        found = np.stack([jensen_shannon(counts, reference.word_counts), jensen_shannon(characters, reference.characters)])
        nearer = found[0] < best[0]
        best[:, nearer] = found[:, nearer]
    return np.where(np.isinf(best[1]), 0, best[1]), np.where(np.isinf(best[0]), 0, best[0])


def quality_rules(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", lang: str = "lang") -> DataFrame:
    """Judge every document by plain rules and by its distance from the language references.

    Returns one row per row of ``docs``: its id (any column, of any type), the base counts,
    ``base_failed``, both distances and ``kept``.  A null or empty text has no
    words and fails; without any document of a known language only the base
    rules decide.  Histograms of short texts vary by chance, so documents under
    ``MIN_WORDS_COMPARED`` words are not held to the common-word distance, nor those
    under ``MIN_CHARACTERS_COMPARED`` characters in words to the character distance.
    """
    references = language_references(docs, text, lang)

    def judge(texts: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for column in in_slices(texts):
            batch = read_batch(column)
            base = base_counts(batch, batch.hashes())
            by_class, by_word = distances(batch, batch.hashes(fold_case=True), references)
            n = base["n_words"]
            failed = (n < MIN_WORDS) | (100 * base["n_repeat_words"] > MAX_REPEATED_PERCENT * n)
            far = ((by_class > MAX_CHARACTER_DISTANCE) & (base["word_chars"] >= MIN_CHARACTERS_COMPARED)) | ((by_word > MAX_WORD_DISTANCE) & (n >= MIN_WORDS_COMPARED))
            columns = [*base.values(), failed, by_class, by_word, ~failed & ~far]
            yield pa.StructArray.from_arrays([pa.array(c) for c in columns], [*base, "base_failed", "character_distance", "word_distance", "kept"])

    found = "struct<n_words: long, word_chars: long, n_symbols: long, n_dup_lines: long, n_repeat_words: long, base_failed: boolean, character_distance: double, word_distance: double, kept: boolean>"
    judge.__annotations__ = {"texts": Iterator[pa.Array], "return": Iterator[pa.Array]}
    # Only texts go to the workers, whatever the id holds.  Spark may run a deterministic function again for each filter on its result.
    verdict, judged = F.arrow_udf(judge, found).asNondeterministic(), f"{doc_id}_judged"
    return docs.select(doc_id, verdict(F.col(text).cast("binary")).alias(judged)).select(doc_id, f"{judged}.*")
