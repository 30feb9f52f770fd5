"""Named corpus queries over a dataset folder; each takes (spark, folder)."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from footpath.llm.bpe import decode_ids, encode_texts
from footpath.llm.chat import rotate_perspectives
from footpath.llm.decontamination import benchmark_passages
from footpath.llm.language import identify_languages
from footpath.llm.language_model import language_model_scores
from footpath.llm.lexical_search import search_documents
from footpath.llm.near_duplicates import near_duplicate_components
from footpath.llm.quality import quality_rules
from footpath.llm.substring_dedup import remove_repeated_passages
from footpath.llm.token_files import read_token_files, write_token_files
from footpath.llm.toxicity import toxicity_scores
from footpath.llm.web_archive import find_captures, read_captures, write_archives
from footpath.session import new_work_folder


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(os.path.join(folder, f"{name}.parquet"))


def documents(spark: SparkSession, folder: str) -> DataFrame:
    return _table(spark, folder, "documents")


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of each document once passages found in earlier documents are cut."""
    cut = remove_repeated_passages(documents(spark, folder).select("doc_id", "text"))
    return cut.select("doc_id", "n_words", "n_removed", F.sha2(F.col("kept").cast("binary"), 256).alias("kept_sha256"))


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """The near-duplicate component of each document, by the Jaccard similarity of its shingles."""
    return near_duplicate_components(documents(spark, folder)).withColumnRenamed("id", "doc_id")


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Base counts and the keep decision of the quality rules for each document."""
    return quality_rules(documents(spark, folder))


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Benchmark items found in documents, with their place and similarity."""
    return benchmark_passages(documents(spark, folder), _table(spark, folder, "benchmark"))


def _remainder(divisor: int) -> Column:
    """The part of the corpus a document falls in, by the checksum of its id."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % divisor


def document_probabilities(spark: SparkSession, folder: str) -> DataFrame:
    """Log probabilities of each document; a fifth of the documents is held out of training."""
    docs = documents(spark, folder).select("doc_id", "text", (_remainder(5) == 1).alias("held_out"))
    scores = language_model_scores(docs, "not held_out").withColumnRenamed("id", "doc_id")
    return scores.select("doc_id", (_remainder(5) == 1).alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score", "bits_per_byte")


def tokenizer_definition(name: str) -> str:
    """The JSON of a tokenizer in the folder that TOKENIZER_DIR names."""
    with open(os.path.join(os.environ["TOKENIZER_DIR"], name), encoding="utf-8") as file:
        return file.read()


def token_file_contents(spark: SparkSession, folder: str) -> DataFrame:
    """Write all documents as token files, and describe what a reader finds in them."""
    path = new_work_folder(spark, "token-files")
    write_token_files(documents(spark, folder), path, tokenizer_definition("word_bpe_49k.json"), end_id=2)
    return read_token_files(spark, path).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


def encoded_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Digests of each document's byte-level token ids and of the text decoded from them."""
    definition = tokenizer_definition("byte_bpe_50k.json")
    # Ids are written before they are decoded: one plan for both would hold two Python workers for each task.
    path = new_work_folder(spark, "ids")
    encode_texts(documents(spark, folder).select("doc_id", "text"), definition).select("doc_id", "ids").write.parquet(path)
    joined = F.concat_ws(",", F.col("ids").cast("array<string>"))
    return decode_ids(spark.read.parquet(path), definition).select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(joined.cast("binary"), 256).alias("ids_sha256"),
        F.sha2(F.col("decoded").cast("binary"), 256).alias("decoded_sha256"),
    )


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The predicted language of each document; a quarter of the documents is held out of training."""
    docs = documents(spark, folder).withColumn("held_out", _remainder(4) == 2)
    found = identify_languages(docs, "not held_out").withColumnRenamed("id", "doc_id")
    return found.select("doc_id", (_remainder(4) == 2).alias("held_out"), "lang_pred", "score", F.size("spans").alias("n_spans"))


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """The toxicity score of each document; a fifth of the labels is held out of training."""
    labels = _table(spark, folder, "labels").where(_remainder(5) != 0)
    found = toxicity_scores(documents(spark, folder), labels).withColumnRenamed("id", "doc_id")
    return found.select("doc_id", (_remainder(5) == 0).alias("held_out"), "score", "predicted")


def chat_perspectives(spark: SparkSession, folder: str) -> DataFrame:
    """Every conversation rendered from the point of view of each participant."""
    return rotate_perspectives(_table(spark, folder, "conversations"))


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Write all pages as web archives, look every URL up in their index, and describe the records found."""
    pages, path = _table(spark, folder, "pages"), new_work_folder(spark, "archives")
    write_archives(pages, path)
    found = read_captures(find_captures(pages, path), path, with_payload=False)
    page_id = pages.schema["page_id"].dataType
    return found.select(
        F.col("capture_id").cast(page_id).alias("page_id"), "payload_bytes", "payload_digest", "record_type", F.col("refers_to").cast(page_id).alias("refers_to"), "url"
    )


def ranked_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The ten best-matching documents for each benchmark item."""
    return search_documents(documents(spark, folder), _table(spark, folder, "benchmark"))
