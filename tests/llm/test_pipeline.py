"""Every pipeline stage, and the whole pipeline, over a small made-up corpus with odd columns."""

from __future__ import annotations

from collections import Counter

import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from warehouse_ops.llm import jobs, stages

from .texts import changed, corpus, prose

#: Own columns with names that operators use for their results.
CLASHING = ("size", "_key", "kept", "n_words", "_row", "row", "copies", "target", "document", "class_id", "_doc")
ITEM = prose(77, 30)


@pytest.fixture(scope="module")
def docs(spark):
    rows = corpus() + [(50, prose(8, 60) + " " + ITEM + " " + prose(9, 60), "b"), (51, "word " * 90, "a")]
    schema = "doc_id long, text string, source string, " + ", ".join(f"{c} string" for c in CLASHING)
    return spark.createDataFrame([(*r, *(f"{c} of {k}" for c in CLASHING)) for k, r in enumerate(rows)], schema)


@pytest.fixture(scope="module")
def folder(spark, docs, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("corpus"))
    docs.write.parquet(f"{path}/documents.parquet")
    spark.createDataFrame([(1, ITEM), (2, None)], "item_id long, text string").write.parquet(f"{path}/benchmark.parquet")
    return path


@pytest.mark.parametrize("stage", [s for _, s in corpus_pipeline.STAGES[:-1]])
def test_stages_return_their_documents_unchanged(spark, docs, folder, stage):
    before, got = Counter(map(tuple, docs.collect())), stage(spark, docs, folder)
    after = Counter(map(tuple, got.collect()))
    assert got.columns == docs.columns and after and after.keys() <= before.keys()
    texts = Counter(r[1] for r in after.elements())
    if stage is stages.keep_good_documents:
        assert "word " * 90 not in texts and None not in texts and prose(1, 120) in texts
    if stage is stages.keep_one_of_each_group:
        assert texts[prose(1, 120)] == 1 and changed(prose(1, 120), 100) not in texts and prose(2, 90) in texts
    if stage is stages.drop_leaked_documents:
        assert sum(before.values()) - sum(after.values()) == 1 and not any(ITEM in (t or "") for t in texts)
    if stage is stages.repeat_by_source_weight:
        assert max(after.values()) == 2
    assert stage(spark, docs.limit(0), folder).count() == 0


def test_the_pipeline_applies_all_stages_in_order(spark, docs, folder):
    kept = docs
    for _, stage in corpus_pipeline.STAGES[:2]:
        kept = stage(spark, kept, folder)
    tokenizer = Tokenizer.from_str(jobs.tokenizer_text())
    allowed = {(r.doc_id, *tokenizer.encode(r.text, add_special_tokens=False).ids, 2) for r in kept.collect() if r.doc_id != 50}
    got = corpus_pipeline.run(spark, folder).collect()
    assert got and {(r.doc_id, *r.ids) for r in got} <= allowed
