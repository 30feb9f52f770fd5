"""Byte-pair encoding through a table of distinct words, and decoding through the pieces of ids.

Words are counted over the whole corpus, each frequent word is encoded once,
and its ids are put back at every position where it stands.  The table that
the workers hold has a largest size; a word beyond it is rare, and is encoded
where it occurs.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from footpath.llm.budget import least_count
from footpath.llm.tokenizer import INNER_SPACE, LONGEST, WordIds, byte_characters, load
from footpath.llm.words import in_slices
from footpath.session import new_work_folder

#: Most words in the table that every worker holds, about 150 bytes each.
TABLE_WORDS = 400_000


def split_words(text: str | None) -> list[str]:
    """Parts of a text that a byte-level vocabulary encodes independently of each other.

    A part is a word with the space before it.  A text with a space between
    other white space stays whole, because that splits by its surroundings.
    """
    if not text:
        return []
    if INNER_SPACE.search(text):
        return [text]
    if "\0" in text:
        first, *rest = text.split(" ")
        return [first] * bool(first) + [" " + w for w in rest]
    parts = text.replace(" ", "\0 ").split("\0")
    return parts if parts[0] else parts[1:]


def word_table(texts: DataFrame, definition: str) -> DataFrame:
    """(word, ids) of the most frequent distinct words of a text column, each encoded once."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for record in batches:
            words: Counter[str] = Counter()
            for part in in_slices([record]):
                for text in part.column(0).to_pylist():
                    words.update(split_words(text))
            for long in [w for w in words if len(w) > LONGEST]:
                del words[long]
            yield pa.RecordBatch.from_arrays([pa.array(words.keys(), pa.string()), pa.array(words.values(), pa.int64())], ["word", "n"])

    shared = texts.sparkSession.sparkContext.broadcast(definition)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids = WordIds(shared.value)
        for record in batches:
            yield pa.RecordBatch.from_arrays([record.column(0), pa.array([ids[w] for w in record.column(0).to_pylist()], pa.binary())], ["word", "ids"])

    path = new_work_folder(texts.sparkSession, "words")
    texts.mapInArrow(count, "word string, n long").groupBy("word").agg(F.sum("n").alias("n")).write.parquet(path)
    counts = texts.sparkSession.read.parquet(path)
    frequent = counts.where(F.col("n") >= least_count(counts, "n", TABLE_WORDS))
    return frequent.select("word").repartition("word").mapInArrow(encode, "word string, ids binary")


def encode_texts(docs: DataFrame, definition: str, text: str = "text", ids: str = "ids") -> DataFrame:
    """Add the token ids of every text, as the tokenizers library encodes it without special tokens added.

    A null or empty text has no ids.  ``definition`` is the JSON of a
    byte-level tokenizer.  An existing column named like ``ids`` is replaced.
    """
    context = docs.sparkSession.sparkContext
    table = word_table(docs.select(F.col(text).cast("string")), definition).toArrow()
    shared = context.broadcast((definition, table))

    def encode(columns: Iterator[pa.Array]) -> Iterator[pa.Array]:
        # The word table lives as long as the task, not as long as the worker.
        definition, table = shared.value
        words = WordIds(definition, zip(table["word"].to_pylist(), table["ids"].to_pylist()))
        for column in in_slices(columns):
            found = [b"".join(map(words.__getitem__, split_words(t))) for t in column.to_pylist()]
            ends = np.cumsum([0] + [len(x) // 4 for x in found], dtype=np.int32)
            yield pa.ListArray.from_arrays(pa.array(ends), pa.array(np.frombuffer(b"".join(found), "<i4")))

    encode.__annotations__ = {"columns": Iterator[pa.Array], "return": Iterator[pa.Array]}
    return docs.withColumn(ids, F.arrow_udf(encode, "array<int>")(F.col(text).cast("string")))


def id_pieces(definition: str) -> list[bytes]:
    """The bytes of every id of a byte-level vocabulary."""
    byte_of = {c: b for b, c in enumerate(byte_characters())}
    tokenizer = load(definition)
    pieces = [b""] * tokenizer.get_vocab_size()
    for piece, number in tokenizer.get_vocab().items():
        known = all(c in byte_of for c in piece)
        pieces[number] = bytes(byte_of[c] for c in piece) if known else piece.encode()
    return pieces


def decode_ids(docs: DataFrame, definition: str, ids: str = "ids", text: str = "decoded") -> DataFrame:
    """Add the text of every list of ids, special tokens included; bytes that are not UTF-8 become U+FFFD."""
    pieces = docs.sparkSession.sparkContext.broadcast(id_pieces(definition))

    def decode(columns: Iterator[pa.Array]) -> Iterator[pa.Array]:
        piece = pieces.value.__getitem__
        for column in in_slices(columns):
            yield pa.array([b"".join(map(piece, own or ())).decode("utf-8", "replace") for own in _lists(column)], pa.string())

    decode.__annotations__ = {"columns": Iterator[pa.Array], "return": Iterator[pa.Array]}
    return docs.withColumn(text, F.arrow_udf(decode, "string")(ids))


def _lists(column: pa.ListArray) -> Iterator[list[int] | None]:
    for own in column:
        yield own.values.to_numpy().tolist() if own.is_valid else None
