"""Prepare a text corpus for training: filter, deduplicate, decontaminate, mix, encode.

Each stage is one operator of ``warehouse_ops.llm`` over what its predecessor kept. All
but the last return the columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from warehouse_ops.llm import stages
from warehouse_ops.llm.storage import stored
from warehouse_ops.sources.tables import read_table

STAGES = [
    ("quality rules", stages.keep_good_documents),
    ("n-gram Jaccard join", stages.keep_one_of_each_group),
    ("benchmark decontamination", stages.drop_leaked_documents),
    ("mixing sources to target weights", stages.repeat_by_source_weight),
    ("token-ID output", stages.write_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table in ``sf_dir``; each one is written and read again."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES[:-1]:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return STAGES[-1][1](spark, docs, sf_dir)
