"""Source divergence, vector search and infilling, each against plain Python on made-up rows."""

from __future__ import annotations

import hashlib
import re
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from warehouse_ops.llm import divergence, infill, search

from .texts import corpus, prose

TERM = re.compile("[^\x00-\x40\x5b-\x60\x7b-\x7f]+")


def plain_audit(rows, least_docs=3, most_terms=200):
    docs, uses = defaultdict(set), defaultdict(Counter)
    groups = {(lang or "", source or "") for lang, source, _ in rows}
    for at, (lang, source, text) in enumerate(rows):
        lower = re.sub("[A-Z]+", lambda m: m[0].lower(), text or "")
        for term in TERM.findall(lower):
            docs[lang or "", term].add(at)
            uses[lang or "", source or ""][term] += 1
    out = []
    for lang, source in groups:
        kept = [t for (own, t), at in docs.items() if own == lang and len(at) >= least_docs]
        of = {s: [uses[lang, s][t] for t in kept] for own, s in groups if own == lang}
        share = lambda counts: [1 + 10**9 * (c + 1) // (sum(counts) + len(kept)) for c in counts]
        far = lambda p, q: (p - q) ** 2 // q
        p = share(of[source])
        pairs = [(-sum(map(far, p, share(c))), s) for s, c in of.items() if s != source]
        q = share([sum(x) for x in zip(*of.values())])
        terms = [(-far(a, b), t) for t, c, a, b in zip(kept, of[source], p, q) if c and a > b]
        for part, found in (("pair", pairs), ("term", terms)):
            found = sorted(found, key=lambda x: (x[0], x[1].encode()))[:most_terms if part == "term" else None]
            out += [(lang, source, part, item, -value, k) for k, (value, item) in enumerate(found, 1)]
    return Counter(out)


def audit_rows():
    rows = [("xy"[k % 2], f"s{k % 5}", prose(k % 23, 40 + k)) for k in range(60)]
    return rows + [(None, None, "A b"), ("x", None, None), ("x", "s1", ""), ("z", "only", "rare"), ("y", "S", "ÉTÉ été Été 漢字漢字漢字漢字"),
                   ("y", "S", "Été 漢字漢字漢字漢字 don't"), ("y", "s1", "ÉTÉ Été 漢字漢字漢字漢字x 漢字漢字漢字漢字")] + [("x", "s9", "Repeated row")] * 3


@pytest.mark.parametrize("most_terms", [200, 3])
def test_source_audit_matches_plain_python(spark, most_terms):
    rows = audit_rows()
    docs = spark.createDataFrame(rows, "lang string, source string, text string").withColumn("uses", F.lit("clash"))
    got = divergence.audit_sources(docs, most_terms=most_terms)
    assert Counter(map(tuple, got.collect())) == plain_audit(rows, most_terms=most_terms)


def test_source_audit_with_small_pieces_and_a_full_bit_table(spark, monkeypatch):
    """Neither the cuts of long texts nor shared bits change the result."""
    rows = audit_rows()
    whole = b"Some words 'cut' anywhere, even a-long-one"
    for size in (1, 3, 7):
        monkeypatch.setattr(divergence, "PIECE_BYTES", size)
        assert sum(divergence._terms(whole), []) == [t.encode() for t in TERM.findall(whole.decode().lower())]
    docs = spark.createDataFrame(rows, "lang string, source string, text string")
    common = {tuple(r) for r in divergence.count_common_terms(docs.na.fill(""), prefix_bytes=()).select("lang", "term", "uses").collect()}
    for lengths in ((1,), (2, 3, 5), (4, 8, 16)):
        got = divergence.count_common_terms(docs.na.fill(""), prefix_bytes=lengths).select("lang", "term", "uses")
        assert {tuple(r) for r in got.collect()} == common


def test_source_audit_without_terms(spark):
    docs = spark.createDataFrame([("x", "a", None), ("x", "b", "1 2 3")], "lang string, source string, text string")
    assert sorted(map(tuple, divergence.audit_sources(docs).collect())) == [("x", "a", "pair", "b", 0, 1), ("x", "b", "pair", "a", 0, 1)]
    assert divergence.audit_sources(docs.limit(0)).count() == 0


def plain_search(queries, vectors, k):
    """Copies of a query count once."""
    out = []
    for own, query in {q: v for q, v in queries if q is not None and v is not None and None not in v}.items():
        scores = [(-sum(a * b for a, b in zip(query, v)), i) for i, v in vectors
                  if i is not None and v is not None and None not in v and i != own]
        out += [(own, rank, i, -s) for rank, (s, i) in enumerate(sorted(scores)[:k], 1)]
    return Counter(out)


def search_rows(seed: int, n: int, width: int, sparse: float = 0.0) -> list:
    rng = np.random.default_rng(seed)
    values = rng.integers(-40, 40, (n, width)) * (rng.random((n, width)) >= sparse)
    values[n // 2:n // 2 + n // 4] = values[0]  # many copies, so many ties
    return [(k, [int(x) for x in v]) for k, v in enumerate(values)]


@pytest.mark.parametrize("sparse,shard,group,components", [(0.0, 8192, 512, 1 << 22), (0.9, 16, 3, 1 << 22), (0.5, 50, 7, 200)])
def test_best_matches_equal_plain_python(spark, monkeypatch, sparse, shard, group, components):
    monkeypatch.setattr(search, "BLOCK_COMPONENTS", components)
    rows = search_rows(3, 300, 12, sparse) + [(500, None), (501, [1, None]), (502, []), (503, [5]), (None, [1, 2]), (504, [0] * 12)]
    schema = "id long, vector array<long>"
    vectors = spark.createDataFrame(rows, schema).withColumn("score", F.lit("clash")).repartition(3)
    wanted = [r for r in rows if r[0] is None or r[0] % 10 == 0 or r[0] > 499]
    queries = spark.createDataFrame(wanted + wanted[:2], schema)
    assert Counter(map(tuple, search.best_matches(queries, vectors, 5).collect())) == plain_search(wanted, rows, 5)
    best = search._Best(np.array([r[0] for r in rows[:50]]), np.array([r[1] for r in rows[:50]]), 5)
    monkeypatch.setattr(search, "GROUP_ROWS", group)
    for at in range(0, 300, shard):
        part = rows[at:min(at + shard, 300)]
        best.compare(np.array([r[0] for r in part]), np.array([r[1] for r in part]))
    found = Counter((int(best.ids[q]), int(v), int(s)) for q, v, s in zip(best.query, best.vector, best.score))
    assert found == Counter((q, v, s) for q, _, v, s in plain_search(rows[:50], rows[:300], 5))


def test_best_matches_of_few_rows_and_large_values(spark):
    big = [(1, [2**30, 1]), (2, [2**31, 3]), (3, [-1, 2**20])]
    vectors = spark.createDataFrame(big, "id long, vector array<long>")
    assert Counter(map(tuple, search.best_matches(vectors, vectors, 5).collect())) == plain_search(big, big, 5)
    assert search.best_matches(vectors.limit(0), vectors).count() == search.best_matches(vectors, vectors.limit(0)).count() == 0


def test_scaled_vectors_drop_what_is_not_finite(spark):
    rows = [([0.5, -0.01],), ([float("nan")],), ([float("-inf")],), ([None],), (None,), ([],)]
    got = spark.createDataFrame(rows, "v array<float>").select(search.scaled(F.col("v"), 64)).collect()
    assert [r[0] for r in got] == [[32, -1], None, None, None, None, []]


def plain_infill(key, text):
    text, digest = text or "", hashlib.sha256(f"1:{'' if key is None else key}".encode()).hexdigest()
    h = [int(digest[k:k + 8], 16) for k in range(0, 32, 8)]
    n = len(text)
    if not text or re.search("<[PSM]>", text) or h[2] % 100 >= 90:
        return n, "plain", None, None, text
    a, b = sorted((h[0] % (n + 1), h[1] % (n + 1)))
    if h[3] % 100 < 20:
        return n, "spm", a, b - a, f"<S>{text[b:]}<P>{text[:a]}<M>{text[a:b]}"
    return n, "psm", a, b - a, f"<P>{text[:a]}<S>{text[b:]}<M>{text[a:b]}"


def test_infilling_matches_plain_python_and_is_undone(spark, monkeypatch):
    monkeypatch.setattr(infill, "BLOCK", 7)
    rows = [(key, text) for key, text, _ in corpus()] + [
        (100 + k, t) for k, t in enumerate(["😀" * 15, "a<P>b", "<S", "x\r\n \u0085y\n", "$1\\2<", "P>", "é"] * 12)]
    docs = spark.createDataFrame(rows, "doc_id long, text string").withColumn("n", F.lit("clash"))
    made = infill.infill_texts(docs)
    got = made.select("doc_id", "text", "n", "form", "prefix_chars", "middle_chars", "output",
                      infill.restored_text(F.col("output"), F.col("form")).alias("restored")).collect()
    assert len(got) == len(rows)
    for key, text, *found, restored in got:
        assert tuple(found) == plain_infill(key, text)
        assert restored == (text or "")
    assert {r.form for r in got} == {"plain", "psm", "spm"}
    assert infill.infill_texts(docs.limit(0)).count() == 0


def test_infilling_of_a_very_long_text(spark):
    text = F.concat(F.repeat(F.lit("long text 漢\n"), 400_000), F.lit("end"))
    made = infill.infill_texts(spark.range(4).select(F.col("id").alias("doc_id"), text.alias("text")))
    same = infill.restored_text(F.col("output"), F.col("form")) == F.col("text")
    assert [tuple(r) for r in made.select("n", same).distinct().collect()] == [(4_800_003, True)]
