"""Quality rules as a short-circuit cascade, in SQL expressions only.

A document is kept if no rule rejects it. Rules run one after the other and a rejected
document skips the rest, so the order decides the cost: on a bounded sample each rule's time
and rate of rejection are measured, and rules run by rejections per second, highest first.
The order never changes which documents are kept.
"""

from __future__ import annotations

import time
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .words import SPACES, WORD_PATTERN, let, words_of

SYMBOLS = "#*$%&|<>"
#: Most documents in the sample that the order of the rules is learned from.
SAMPLE_ROWS = 500


def _without(text: Column, characters: str) -> Column:
    return F.translate(text, characters, "")


def _repeated_words(words: Column, window: int) -> Column:
    """Words that lie in a run of ``window`` words found at two places or more in ``words``.

    The runs are hashed and sorted, equal neighbours mark repeated runs, and the words under
    them are counted from the sorted starts: linear memory, no comparison of all runs.
    """
    def runs(hashes: Column) -> Column:
        return F.transform(F.sequence(F.lit(1), F.size(hashes) - (window - 1)),
                           lambda i: F.xxhash64(F.slice(hashes, i, window)))

    def starts(ordered: Column) -> Column:
        near = lambda i: F.get(ordered, i)["run"]
        return F.sort_array(F.transform(F.filter(
            ordered, lambda x, i: (near(i - 1) == x["run"]) | (near(i + 1) == x["run"])), lambda x: x["at"]))

    def covered(found: Column) -> Column:
        return F.aggregate(found, F.struct(F.lit(0).alias("n"), F.lit(-window).alias("last")),
                           lambda a, at: F.struct((a["n"] + F.least(F.lit(window), at - a["last"])).alias("n"),
                                                  at.alias("last")))["n"]

    def count(found: Column) -> Column:
        pairs = F.transform(found, lambda h, i: F.struct(h.alias("run"), i.alias("at")))
        return F.when(F.size(F.array_distinct(found)) == F.size(found), 0).otherwise(
            covered(let(F.sort_array(pairs), starts)))

    hashes = F.transform(words, lambda w: F.xxhash64(w))
    return F.when(F.size(words) <= window, 0).otherwise(let(let(hashes, runs), count)).cast("long")


def with_text_features(docs: DataFrame, text: str = "text") -> DataFrame:
    """Add ``n_words``, ``word_chars``, ``n_symbols``, ``n_dup_lines`` and ``n_repeat_words``.

    All are longs over the whole text; a null text counts as empty. Lines without a word are
    no duplicates. Columns of those names are replaced.
    """
    whole = F.coalesce(F.col(text), F.lit(""))
    lines = F.filter(F.split(whole, "\n"), lambda line: F.length(_without(line, SPACES)) > 0)
    words = words_of(F.col(text))
    both = let(words, lambda w: F.struct(F.size(w).cast("long").alias("n"), _repeated_words(w, 8).alias("again")))
    out = docs.withColumn("_words", both).withColumns({
        "word_chars": F.length(_without(whole, SPACES)).cast("long"),
        "n_symbols": (F.length(whole) - F.length(_without(whole, SYMBOLS))).cast("long"),
        "n_dup_lines": let(lines, lambda x: F.size(x) - F.size(F.array_distinct(x))).cast("long")})
    return out.withColumns({"n_words": F.col("_words.n"), "n_repeat_words": F.col("_words.again")}).drop("_words")


@dataclass(frozen=True)
class Rule:
    """A named test; documents for which ``rejects`` is true go, null counts as false."""

    name: str
    rejects: Column


def default_rules(text: str = "text") -> list[Rule]:
    """Rules for running prose; they read the columns of ``with_text_features``."""
    whole, n = F.col(text), F.col("n_words")
    letters = F.length(F.regexp_replace(whole, "[^A-Za-z]", ""))
    distinct = F.size(F.array_distinct(F.regexp_extract_all(whole, F.lit(WORD_PATTERN), F.lit(0))))
    return [
        Rule("symbols", F.col("n_symbols") > 0.1 * n),
        Rule("exclamations", F.length(whole) - F.length(_without(whole, "!")) > 0.2 * n),
        Rule("word_length", ~(F.col("word_chars") / F.nullif(n, F.lit(0))).between(2, 15)),
        Rule("repeated_lines", F.col("n_dup_lines") > 0.5 * F.size(F.split(whole, "\n"))),
        Rule("capitals", F.length(F.regexp_replace(whole, "[^A-Z]", "")) > 0.4 * letters),
        Rule("few_words", (n >= 50) & (distinct < 0.05 * n)),
    ]


def order_rules(docs: DataFrame, rules: list[Rule], sample_rows: int = SAMPLE_ROWS) -> list[Rule]:
    """``rules`` by rejections per second on a sample of at most ``sample_rows`` documents."""
    sample = docs.limit(sample_rows).persist()
    try:
        rates = sample.agg(F.count(F.lit(1)).alias("_n"), *[
            F.count_if(r.rejects).alias(f"r{k}") for k, r in enumerate(rules)]).first()
        worth = {}
        for k, rule in enumerate(rules):
            began = time.perf_counter()
            sample.agg(F.count_if(rule.rejects)).first()
            worth[rule.name] = rates[f"r{k}"] / max(time.perf_counter() - began, 1e-4)
        return sorted(rules, key=lambda r: -worth[r.name])
    finally:
        sample.unpersist()


def cascade(rules: list[Rule]) -> Column:
    """Name of the first rule that rejects the document, else null; later rules don't run."""
    verdict = F.lit(None).cast("string")
    for rule in reversed(rules):
        verdict = F.when(rule.rejects, F.lit(rule.name)).otherwise(verdict)
    return verdict


def judge_documents(docs: DataFrame, text: str = "text", rules: list[Rule] | None = None,
                    least_words: int = 20, most_repeated: int = 30) -> DataFrame:
    """``docs`` with text features, ``base_failed``, ``rejected_by`` and ``kept``.

    ``base_failed``: fewer than ``least_words`` words, or over ``most_repeated`` percent of
    the words lie in repeated eight-word runs. Other documents pass through the cascade;
    ``rejected_by`` names the rule that stopped one, and depends on the learned order if
    several would. Null and empty texts fail the base test. Repeated rows are judged alike.
    """
    docs = with_text_features(docs, text)
    failed = ((F.col("n_words") < least_words)
              | (100 * F.col("n_repeat_words") > most_repeated * F.col("n_words")))
    ordered = order_rules(docs, rules or default_rules(text))
    return (docs.withColumn("base_failed", failed)
            .withColumn("rejected_by", F.when(F.col("base_failed"), F.lit("base")).otherwise(cascade(ordered)))
            .withColumn("kept", F.col("rejected_by").isNull()))
