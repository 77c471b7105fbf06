"""Operators that judge, score or mix single documents."""

from __future__ import annotations

import math
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from warehouse_ops.llm import language, mixing, perplexity, quality
from warehouse_ops.llm.words import word_count

from .texts import corpus, prose, words

SCHEMA = "doc_id long, text string, source string"


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame(corpus(), SCHEMA)


def features(text):
    text = text or ""
    w = words(text)
    runs = defaultdict(list)
    for k in range(len(w) - 7):
        runs[tuple(w[k:k + 8])].append(k)
    again = {k + j for at in runs.values() if len(at) > 1 for k in at for j in range(8)}
    lines = [x for x in text.split("\n") if words(x)]
    return (len(w), sum(map(len, w)), sum(text.count(c) for c in "#*$%&|<>"), len(lines) - len(set(lines)), len(again))


def test_text_features_match_plain_python(spark, docs):
    odd = [(20, "a b c d e f g h " * 3 + "x", "a"), (21, "| a | b\n\n| a | b\n", "a"), (22, "w " * 7, "b")]
    got = quality.with_text_features(docs.union(spark.createDataFrame(odd, SCHEMA))).select(
        "text", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words").collect()
    assert len(got) == len(corpus()) + 3
    for text, *found in got:
        assert tuple(found) == features(text), text


def test_rules_keep_prose_and_reject_junk(spark):
    good = prose(7, 200)
    rows = [(1, good), (2, " ".join(w + "***" for w in good.split())), (3, good.upper()), (4, "the word " * 100),
            (5, "\n".join([good.split("\n")[0]] * 40)), (6, None), (7, good)]
    docs = spark.createDataFrame(rows, "doc_id int, text string").withColumn("n_words", F.lit("clash"))
    got = {r.doc_id: r for r in quality.judge_documents(docs).collect()}
    assert [k for k, r in sorted(got.items()) if r.kept] == [1, 7]
    assert got[6].base_failed and got[4].base_failed and got[2].rejected_by == "symbols"


def test_rule_order_prefers_rejections_per_second(spark):
    docs = spark.createDataFrame([(k, prose(k, 50)) for k in range(40)], "doc_id int, text string")
    rules = [quality.Rule("never", F.length("text") < 0), quality.Rule("always", F.length("text") > 0)]
    assert [r.name for r in quality.order_rules(docs, rules)] == ["always", "never"]
    assert quality.judge_documents(docs.limit(0)).count() == 0


def water_fill(sizes, weights=(3, 1, 2), share=1.5, most=2.0):
    """Targets by sharing the excess again and again."""
    names = sorted(sizes, key=lambda s: (s is None, (s or "").encode()))
    weight = {s: weights[k % len(weights)] for k, s in enumerate(names)}
    target, left, open_ = dict.fromkeys(names, 0.0), share * sum(sizes.values()), set(names)
    while left > 1e-9 and open_:
        total, extra = sum(weight[s] for s in open_), 0.0
        for s in list(open_):
            target[s] += left * weight[s] / total
            if target[s] >= most * sizes[s]:
                extra += target[s] - most * sizes[s]
                target[s] = most * sizes[s]
                open_.discard(s)
        left = extra
    return target


def test_mix_meets_targets_and_repeats_itself(spark):
    rows = [(k, prose(k, 1 + k % 50), ("a", "b", None, "ä", "z")[k % 5 if k % 3 else 0]) for k in range(400)]
    rows += [(500, "copied words", "b")] * 60 + [(501, None, "empty"), (502, "", "empty")]
    docs = spark.createDataFrame(rows, SCHEMA).withColumn("size", word_count(F.col("text"))).withColumn("left", F.lit(1))
    first, second = ([(r.doc_id, r.source, r.size, r.target, r.copies) for r in mixing.mix_sources(d).collect()]
                     for d in (docs, docs))
    assert Counter(first) == Counter(second) and len(first) == len(rows)
    sizes, taken, targets = Counter(), Counter(), {}
    for _, source, size, target, copies in first:
        sizes[source] += size
        taken[source] += size * copies
        targets[source] = target
        assert size * copies <= 2 * size
    for source, target in water_fill(sizes).items():
        assert targets[source] == pytest.approx(target)
        assert abs(taken[source] - target) <= 50
    assert mixing.mix_sources(docs.limit(0)).count() == 0


def test_language_network_on_held_out_texts(spark):
    # made-up languages of different syllables
    def text(lang, k):
        return prose(k, 60).translate(str.maketrans("aeiou", ("aeiou", "ouaei", "éüöäß")[lang])) if k % 40 else None
    rows = [(k, text(k % 3, k), f"l{k % 3}" if k % 7 else None, "clash") for k in range(600)] + [
        (900 + k, t, None, "x") for k, t in enumerate(("12 34 !", "½", "² ①", "ª", "१२"))]
    docs = spark.createDataFrame(rows, "doc_id int, text string, lang string, score string")
    net = language.learn_languages(docs, F.col("doc_id") < 400)
    got = {r.doc_id: r for r in language.predict_languages(docs.drop("lang"), net).collect()}
    held = [k for k in range(400, 600) if k % 40]
    assert sum(got[k].lang_pred == f"l{k % 3}" for k in held) >= 0.97 * len(held)
    assert all(0 <= r.score <= 1 for r in got.values())
    assert [got[k].lang_pred == "und" for k in (0, 900, 901, 902, 903, 904)] == [True, True, True, True, False, True]
    assert language.learn_languages(docs.limit(0), F.lit(True)) is None
    assert {r.lang_pred for r in language.predict_languages(docs, None).collect()} == {"und"}


def fold(word):
    return "".join(c.lower() if "A" <= c <= "Z" else c for c in word)


def test_base_score_and_smoothing(spark, docs):
    rows = corpus()
    tokens = [[*map(fold, words(t)), None] for _, t, _ in rows]
    learned = [(i or 0) % 4 != 3 for i, _, _ in rows]
    seen = Counter(w for t, keep in zip(tokens, learned) if keep for w in t)
    n, v = seen.total(), len(seen)
    want = Counter((i, keep, len(t), sum(seen[w] > 0 for w in t), n,
                    round(sum(math.log10((seen[w] + 1) / (n + v + 1)) for w in t), 6))
                   for (i, _, _), t, keep in zip(rows, tokens, learned))
    got = perplexity.score_documents(docs, F.coalesce("doc_id", F.lit(0)) % 4 != 3).collect()
    assert Counter((*r[:5], round(r.base_score, 6)) for r in got) == want
    assert all(r.score < 0 for r in got)
    # a text whose copies were learned is far likelier than under single-word counts
    assert next(r for r in got if r.doc_id == 2).score > next(r for r in got if r.doc_id == 2).base_score
    assert perplexity.score_documents(docs.limit(0), F.lit(True)).count() == 0


def test_learned_weights_favour_the_better_estimate():
    import numpy as np
    cells = np.array([(3, 100, 0.5, 0.01, 0.001), (4, 100, 0.0, 0.2, 0.001)])
    weights = perplexity.learn_weights(cells)
    assert weights[3].argmax() == 0 and weights[4].argmax() == 1
    assert np.allclose(weights.sum(1), 1) and (weights[:, 2] > 0).all()
