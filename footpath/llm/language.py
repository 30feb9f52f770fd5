"""Language identification for mixed-language text.

A word's script narrows the languages it may belong to.  Its score in each of
them is the log probability of its four-byte runs, learned from labelled text.
A Viterbi pass over the words, in which changing language has a price, then
labels spans of each document.
"""

from __future__ import annotations

from bisect import bisect_right
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

UNDETERMINED = "und"
BUCKETS = 1 << 16
SWITCH_PENALTY = 12.0

#: A language uses a script when it has at least this share of the language's letters.
SCRIPT_SHARE = 0.02

#: First code point of each script range and its name; a range ends where the next begins.
SCRIPTS = (
    (0x0000, "latin"),
    (0x0370, "greek"),
    (0x0400, "cyrillic"),
    (0x0530, "armenian"),
    (0x0590, "hebrew"),
    (0x0600, "arabic"),
    (0x0780, "other"),
    (0x0900, "indic"),
    (0x0E00, "thai"),
    (0x0E80, "other"),
    (0x10A0, "georgian"),
    (0x1100, "hangul"),
    (0x1200, "other"),
    (0x1E00, "latin"),
    (0x1F00, "greek"),
    (0x2000, "other"),
    (0x3040, "kana"),
    (0x3100, "han"),
    (0xA000, "other"),
    (0xAC00, "hangul"),
    (0xD7B0, "other"),
    (0xF900, "han"),
    (0xFB00, "other"),
)
_FIRST = [first for first, _ in SCRIPTS]
_REMEMBERED = 300_000


def script_of(word: str) -> tuple[str | None, int]:
    """The script of a word's first letter, and how many letters the word has."""
    letters = len(word) if word.isalpha() else sum(map(str.isalpha, word))
    if not letters:
        return None, 0
    first = ord(next(filter(str.isalpha, word)))
    return SCRIPTS[bisect_right(_FIRST, first) - 1][1] if first > 127 else SCRIPTS[0][1], letters


def byte_runs(words: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Buckets of the four-byte runs of all words, and where each word's runs begin."""
    bodies = [w.encode("utf-8", "replace") for w in words]
    data = np.frombuffer(b"".join(b" " + b + b"   " for b in bodies), dtype=np.uint8).astype(np.uint32)
    sizes = np.array([len(b) + 1 for b in bodies], dtype=np.int64)
    starts = np.cumsum(sizes) - sizes
    runs = data[:-3] | data[1:-2] << 8 | data[2:-1] << 16 | data[3:] << 24
    inside = np.arange(sizes.sum()) + np.repeat(3 * np.arange(len(words)), sizes)
    return (runs[inside] * np.uint32(0x9E3779B1)) >> np.uint32(16), starts


@dataclass
class Model:
    """Languages, the scripts each uses, and log probabilities by bucket and language."""

    languages: list[str]
    scripts: dict[str, np.ndarray]
    logs: np.ndarray
    known: dict[str, int] = field(default_factory=dict)
    scores: np.ndarray = field(default_factory=lambda: np.zeros((0, 0)))
    letters: np.ndarray = field(default_factory=lambda: np.zeros(0, np.int64))

    def learn_words(self, words: set[str]) -> None:
        """Score words not met before.

        A word without letters scores 0 everywhere and counts no letters.  For a
        word of a script that no language uses, all languages compete.
        """
        new = [w for w in words if w not in self.known]
        if len(self.known) + len(new) > _REMEMBERED:
            self.known.clear()
            self.scores = self.scores[:0]
            self.letters = self.letters[:0]
            new = list(words)
        if not new:
            return
        runs, starts = byte_runs(new)
        scores = np.add.reduceat(self.logs[runs], starts, axis=0)
        found = [script_of(word) for word in new]
        letters = np.array([n for _, n in found])
        of_script: dict[str | None, list[int]] = {}
        for k, (script, _) in enumerate(found):
            of_script.setdefault(script, []).append(k)
        for script, rows in of_script.items():
            if script is None:
                scores[rows] = 0
            else:
                allowed = self.scripts.get(script, np.ones(len(self.languages), dtype=bool))
                own = scores[rows]
                own -= own[:, allowed].max(axis=1, keepdims=True)
                own[:, ~allowed] = -1e3
                scores[rows] = own
        self.known.update(zip(new, range(len(self.letters), len(self.letters) + len(new))))
        self.scores = np.concatenate([self.scores.reshape(-1, len(self.languages)), scores])
        self.letters = np.concatenate([self.letters, letters])


def label_words(scores: np.ndarray) -> np.ndarray:
    """The best language of every word when each change of language costs ``SWITCH_PENALTY``.

    Most texts are in one language throughout.  Each part that another labelling
    gives to other languages costs it half a penalty at least, so staying with the best
    single language is best when no run of words gains more than that.
    """
    best = int(scores.sum(axis=0).argmax())
    gain = np.concatenate([np.zeros((1, scores.shape[1])), np.cumsum(scores - scores[:, [best]], axis=0)])
    if (gain - np.minimum.accumulate(gain)).max() <= SWITCH_PENALTY / 2:
        return np.full(len(scores), best)
    total = [0.0] * scores.shape[1]
    steps = []
    for own in scores.tolist():
        top = max(total)
        floor = top - SWITCH_PENALTY
        steps.append((total.index(top), [t < floor for t in total]))
        total = [(t if t > floor else floor) + s for t, s in zip(total, own)]
    label = total.index(max(total))
    labels = []
    for source, changed in reversed(steps):
        labels.append(label)
        if changed[label]:
            label = source
    return np.array(labels[::-1])


def train(docs: DataFrame, text: str, lang: str) -> Model:
    """Learn from all rows with a text and a language: run counts by bucket, letters by script."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for record in batches:
            words: dict[str, Counter[str]] = {}
            for name, body in zip(record.column(0).to_pylist(), record.column(1).to_pylist()):
                words.setdefault(name, Counter()).update(body.lower().split())
            for name, own in words.items():
                if not own:
                    continue
                runs, starts = byte_runs(list(own))
                sizes = np.diff(np.append(starts, len(runs)))
                n = np.bincount(runs, np.repeat(np.fromiter(own.values(), np.int64), sizes), BUCKETS)
                used = np.flatnonzero(n)
                letters: Counter[str] = Counter()
                for word, times in own.items():
                    script, size = script_of(word)
                    letters[script] += size * times
                del letters[None]
                yield pa.RecordBatch.from_arrays(
                    [pa.array([name] * (len(used) + len(letters))), pa.array([None] * len(used) + list(letters), pa.string()), pa.array([*used.tolist(), *[0] * len(letters)], pa.int64()), pa.array([*n[used].tolist(), *letters.values()], pa.float64())],
                    ["lang", "script", "bucket", "n"],
                )

    known = docs.where(F.col(lang).isNotNull() & F.col(text).isNotNull()).select(F.col(lang).cast("string"), F.col(text).cast("string"))
    table = known.mapInArrow(count, "lang string, script string, bucket long, n double").groupBy("lang", "script", "bucket").agg(F.sum("n").alias("n")).toArrow().to_pandas()
    languages = sorted(table["lang"].unique())
    logs = np.zeros((BUCKETS, len(languages)), dtype=np.float64)
    scripts: dict[str, np.ndarray] = {}
    for k, name in enumerate(languages):
        own = table[table["lang"] == name]
        runs, letters = own[own["script"].isna()], own[own["script"].notna()]
        logs[runs["bucket"], k] = runs["n"]
        for script, n in zip(letters["script"], letters["n"]):
            if n >= SCRIPT_SHARE * letters["n"].sum():
                scripts.setdefault(script, np.zeros(len(languages), dtype=bool))[k] = True
    logs = np.log((logs + 0.1) / (logs.sum(axis=0) + 0.1 * BUCKETS)).astype(np.float32)
    return Model(languages, scripts, logs)


def identify_languages(docs: DataFrame, training: str, doc_id: str = "doc_id", text: str = "text", lang: str = "lang") -> DataFrame:
    """Label the language spans of every text, learning from the rows where ``training`` holds.

    Returns (id, lang_pred, score, spans).  ``lang_pred`` has the most letters,
    ``score`` is its share of them, and a span has its language, first word and
    number of words.  A text without letters is undetermined with score 0.
    """
    model = docs.sparkSession.sparkContext.broadcast(train(docs.where(training), text, lang))

    def label(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = model.value
        for record in batches:
            rows = []
            texts = [(body or "").lower().split() for body in record.column(1).to_pylist()]
            if own.languages:
                own.learn_words(set().union(*texts))
            for words in texts:
                at = np.fromiter(map(own.known.__getitem__, words), np.int64, len(words)) if own.languages else np.zeros(0, np.int64)
                if not own.letters[at].any():
                    rows.append((UNDETERMINED, 0.0, []))
                    continue
                labels = label_words(own.scores[at])
                letters = np.bincount(labels, own.letters[at], len(own.languages))
                changes = [0, *(np.flatnonzero(np.diff(labels)) + 1).tolist(), len(labels)]
                spans = [{"lang": own.languages[labels[a]], "first_word": a, "n_words": b - a} for a, b in zip(changes, changes[1:])]
                best = int(letters.argmax())
                rows.append((own.languages[best], float(letters[best] / letters.sum()), spans))
            kinds = pa.string(), pa.float64(), pa.list_(pa.struct([("lang", pa.string()), ("first_word", pa.int64()), ("n_words", pa.int64())]))
            yield pa.RecordBatch.from_arrays([record.column(0)] + [pa.array([r[k] for r in rows], kind) for k, kind in enumerate(kinds)], ["id", "lang_pred", "score", "spans"])

    return docs.select(F.col(doc_id).cast("long"), F.col(text).cast("string")).mapInArrow(label, "id long, lang_pred string, score double, spans array<struct<lang string, first_word long, n_words long>>")
