"""Pipeline stages: each takes ``(spark, docs, sf_dir)`` and returns the documents it keeps.

``docs`` has ``doc_id``, ``text`` and ``source``. Every document comes back with all of its own
columns unchanged, whatever their names: the operators see only what they read, beside the
whole document as one value.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators.relational import bounded_broadcast
from ..session import new_work_folder
from ..sources.tables import read_table
from . import decontaminate, jobs, mixing, quality, similarity, tokens
from .storage import stored
from .words import word_count


def _whole(docs: DataFrame) -> Column:
    return F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("document")


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that a quality rule rejects."""
    return quality.judge_documents(docs.select(_whole(docs), "text")).where("kept").select("document.*")


def _numbered(docs: DataFrame, label: str) -> tuple[DataFrame, DataFrame]:
    """The documents with a unique ``row``, stored so that each use sees the same numbers, and their texts."""
    rows = stored(docs.select(_whole(docs), F.monotonically_increasing_id().alias("row")), label)
    return rows, rows.select("row", "document.text")


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the first document of each group of near duplicates."""
    rows, texts = _numbered(docs, "unique-docs")
    others = stored(similarity.group_similar(texts, "row").where("row <> class_id").select("row"), "near-copies")
    return rows.join(bounded_broadcast(others), "row", "left_anti").select("document.*")


def drop_leaked_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that hold an item of the ``benchmark`` table in ``sf_dir``."""
    rows, texts = _numbered(docs, "leaky-docs")
    leaks = decontaminate.find_leaks(texts.withColumnRenamed("row", "doc_id"), read_table(spark, sf_dir, "benchmark"))
    leaked = stored(leaks.select(F.col("doc_id").alias("row")).distinct(), "leaks")
    return rows.join(bounded_broadcast(leaked), "row", "left_anti").select("document.*")


def repeat_by_source_weight(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeat each document as often as the mix takes it; those it doesn't take go."""
    sized = docs.select(_whole(docs), "doc_id", "source", F.xxhash64("text").alias("text"), word_count(F.col("text")).alias("size"))
    taken = mixing.mix_sources(sized).where("copies > 0")
    return taken.select("document", F.explode(F.sequence(F.lit(1), "copies"))).select("document.*")


def write_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Write the token ids of the final documents and return them as read back."""
    path = new_work_folder(spark, "token-ids")
    tokens.write_token_ids(docs, path, jobs.tokenizer_text(), end_id=2)
    return tokens.read_token_ids(spark, path)
