"""Ready-to-run corpus jobs: each takes a session and the folder of Parquet tables.

Every job applies one operator to a whole table with production settings and returns one
row per document or page.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import new_work_folder
from ..sources.tables import read_table
from . import (decontaminate, divergence, infill, language, lines, mixing, passages, perplexity, quality, search, similarity,
               tokens, warc)
from .words import word_count


def tokenizer_text(folder: str | None = None, name: str = "byte_bpe_50k.json") -> str:
    """The tokenizer file's text; ``folder`` defaults to the environment's TOKENIZER_DIR."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), encoding="utf-8") as file:
        return file.read()


def run_quality_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Text features of every document and whether the quality rules keep it."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    return quality.judge_documents(docs).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept")


def run_token_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Encode all documents, write their token ids and check them as read back."""
    path = new_work_folder(spark, "token-ids")
    tokens.write_token_ids(read_table(spark, folder, "documents"), path, tokenizer_text(), end_id=2)
    return tokens.with_crc32(tokens.read_token_ids(spark, path))


def run_source_mixing(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of each document a mix of 150% of the corpus takes."""
    docs = read_table(spark, folder, "documents").select(
        "doc_id", "source", word_count(F.col("text")).alias("size"), F.xxhash64("text").alias("text"))
    return mixing.mix_sources(docs).select(
        "doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"))


def run_web_archives(spark: SparkSession, folder: str) -> DataFrame:
    """Write all pages as web archives with revisit records and read them back."""
    path = new_work_folder(spark, "archives")
    warc.write_archives(warc.with_originals(read_table(spark, folder, "pages")), path)
    return warc.read_archives(spark, path).drop("url", "payload")


def _fold(parts: int) -> Column:
    """Documents dealt into ``parts`` folds by a checksum of their id; null ids are in fold 0."""
    return F.coalesce(F.pmod(F.crc32(F.col("doc_id").cast("string").cast("binary")), F.lit(parts)), F.lit(0))


def run_language_id(spark: SparkSession, folder: str) -> DataFrame:
    """Predict every document's language, learning from three quarters of the labelled ones."""
    docs = read_table(spark, folder, "documents").withColumn("held_out", _fold(4) == 2)
    network = language.learn_languages(docs, ~F.col("held_out"))
    return language.predict_languages(docs.select("doc_id", "held_out", "text"), network)


def run_decontamination(spark: SparkSession, folder: str) -> DataFrame:
    """Every benchmark item found in a document, with the place and similarity."""
    return decontaminate.find_leaks(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))


def run_near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Class of near duplicates and number of links of every document."""
    return similarity.group_similar(read_table(spark, folder, "documents"))


def run_language_model(spark: SparkSession, folder: str) -> DataFrame:
    """Score every document with word models learned from six sevenths of them."""
    docs = read_table(spark, folder, "documents")
    scores = perplexity.score_documents(docs, _fold(7) != 2)
    return scores.select("doc_id", (~F.col("learned")).alias("held_out"), "n_tokens", "n_known",
                         "train_tokens", "base_score", "score")


def run_line_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """All documents without lines that repeat, exactly or nearly, anywhere before."""
    return lines.drop_repeated_lines(read_table(spark, folder, "documents").select("doc_id", "text"))


def run_repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """What removing repeated 200-byte passages leaves of every document."""
    found = passages.drop_repeated_passages(read_table(spark, folder, "documents"))
    removed = F.aggregate("spans", F.lit(0).cast("long"), lambda n, s: n + s["end"] - s["start"])
    return found.select("doc_id", "n_bytes", removed.alias("n_removed"), F.size("spans").cast("long").alias("n_spans"),
                        F.sha2("kept", 256).alias("kept_sha256"))


def run_source_divergence(spark: SparkSession, folder: str) -> DataFrame:
    """Distances between the sources of each language, and the terms that stand out in each source."""
    return divergence.audit_sources(read_table(spark, folder, "documents"))


def run_vector_search(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 best matches among all embeddings for every twentieth of them, by integer inner product."""
    vectors = read_table(spark, folder, "embeddings").select(
        F.col("vec_id").alias("id"), search.scaled(F.col("embedding"), 64).alias("vector"))
    return search.best_matches(vectors.where(F.col("id") % 20 == 0), vectors)


def run_infilling(spark: SparkSession, folder: str) -> DataFrame:
    """Fill-in-the-middle form of every document, with hashes of the output and of the text restored from it."""
    made = infill.infill_texts(read_table(spark, folder, "documents").select("doc_id", "text"))
    return made.select("doc_id", "n", "form", "prefix_chars", "middle_chars", F.sha2("output", 256).alias("output_sha256"),
                       F.sha2(infill.restored_text(F.col("output"), F.col("form")), 256).alias("restored_sha256"))
