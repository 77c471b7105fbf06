"""Operators that compare documents, lines and passages with each other, against brute force."""

from __future__ import annotations

from collections import Counter

import pyarrow as pa
import pytest

from warehouse_ops.llm import decontaminate, lines, passages, similarity
from warehouse_ops.llm.line_prints import line_prints

from .texts import changed, corpus, prose, words

SCHEMA = "doc_id long, text string, source string"


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame(corpus(), SCHEMA)


def shingle_list(text, fold=False):
    w = words("".join(c.lower() if "A" <= c <= "Z" else c for c in text or "") if fold else text)
    return [tuple(w[k:k + 5]) for k in range(max(len(w) - 4, min(len(w), 1)))]


def groups(rows):
    """Class and links of each row by comparing all pairs."""
    sets = [set(shingle_list(t)) for _, t in rows]
    root, links = list(range(len(rows))), [0] * len(rows)
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and len(a & b) >= 0.8 * len(a | b):
                links[i] += 1
                links[j] += 1
                old, new = root[i], root[j]
                root = [new if r == old else r for r in root]
    ids = {r: min((rows[k][0] for k in range(len(rows)) if root[k] == r and rows[k][0] is not None), default=None)
           for r in root}
    return Counter((rows[k][0], ids[root[k]], links[k]) for k in range(len(rows)))


def test_similar_documents_equal_all_pairs(docs):
    got = Counter(map(tuple, similarity.group_similar(docs).collect()))
    assert got == groups([(i, t) for i, t, _ in corpus()])
    assert similarity.group_similar(docs.limit(0)).count() == 0


def test_group_larger_than_a_tile(spark, monkeypatch):
    monkeypatch.setattr(similarity, "TILE_TEXTS", 8)
    base = prose(11, 80).split()
    rows = [(k, " ".join(base[:k + 20] + [f"new{k}"] + base[k + 21:])) for k in range(45)]
    got = similarity.group_similar(spark.createDataFrame(rows, "doc_id int, text string")).collect()
    assert Counter(map(tuple, got)) == groups(rows)


def test_pruning_bound_follows_the_posterior():
    # 26 of 32 values match on average at 0.8; hardly any such pair has fewer than 10
    assert 8 < similarity.fewest_matches(32, 0.8) < 16 < similarity.fewest_matches(128, 0.8) - 50


def test_leaks_equal_all_windows(spark, docs):
    items = [(1, prose(21, 40)), (2, prose(22, 18)), (3, "one two three"), (4, None), (5, ""), (1, prose(21, 40))]
    rows = [(100, prose(30, 50) + " " + items[0][1].upper() + " " + prose(31, 50)), (101, items[1][1]),
            (102, prose(32, 9) + " " + changed(items[0][1].replace("\n", " "), 39)), (103, changed(items[0][1], 4)),
            (104, "x one two three y"), (105, "One two  three")]
    benchmark = spark.createDataFrame(items, "item_id int, text string")
    both = docs.union(spark.createDataFrame([(*r, "a") for r in rows], SCHEMA))
    want = set()
    for doc, text in [(i, t) for i, t, _ in corpus()] + rows:
        found = shingle_list(text, True)
        for item, passage in items:
            own = Counter(shingle_list(passage, True))
            n = own.total()
            for k in range(max(1, len(found) - n + 1) if n and found else 0):
                if decontaminate.weighted_similarity(Counter(found[k:k + n]), own) >= 0.8:
                    want.add((doc, item))
    got = decontaminate.find_leaks(both, benchmark).collect()
    assert {(r.doc_id, r.item_id) for r in got} == want and len(got) == len(want) >= 4
    assert decontaminate.find_leaks(both, benchmark.limit(0)).count() == 0
    assert decontaminate.find_leaks(both.limit(0), benchmark).count() == 0


def test_benchmark_in_parts_finds_the_same(spark, monkeypatch):
    items = [(k, prose(k, 20)) for k in range(30)]
    benchmark = spark.createDataFrame(items, "item_id int, text string")
    monkeypatch.setattr(decontaminate, "PART_BYTES", 500)
    docs = spark.createDataFrame([(k, prose(90 + k, 10) + " " + t) for k, t in items], "doc_id int, text string")
    got = decontaminate.find_leaks(docs, benchmark).collect()
    assert sorted((r.doc_id, r.item_id) for r in got) == [(k, k) for k in range(30)]


def test_repeated_passages_equal_all_windows(docs):
    rows = [(i, (t or "").encode()) for i, t, _ in corpus()]
    starts = Counter(b[k:k + 200] for _, b in rows for k in range(len(b) - 199))
    want = Counter()
    for doc, b in rows:
        gone = {k + j for k in range(len(b) - 199) if starts[b[k:k + 200]] > 1 for j in range(200)}
        edges = sorted(k for k in gone if k - 1 not in gone), sorted(k + 1 for k in gone if k + 1 not in gone)
        want[doc, len(b), tuple(zip(*edges)), bytes(x for k, x in enumerate(b) if k not in gone)] += 1
    got = passages.drop_repeated_passages(docs).collect()
    assert Counter((r.doc_id, r.n_bytes, tuple(map(tuple, r.spans)), bytes(r.kept)) for r in got) == want
    assert passages.drop_repeated_passages(docs.limit(0)).count() == 0


def test_passages_next_to_each_other_and_within_one_text(spark):
    part = prose(40, 80)[:200]
    rows = [(1, part + part), (2, "x" * 401), (3, "y" * 200), (4, part[:199])]
    got = {r.doc_id: r for r in passages.drop_repeated_passages(
        spark.createDataFrame(rows, "doc_id int, text string")).collect()}
    assert [(s.start, s.end) for s in got[1].spans] == [(0, 400)] and bytes(got[2].kept) == b""
    assert got[3].spans == [] and got[4].spans == []


def test_fuzzy_lines_keep_one_occurrence(spark):
    line = "The quick brown fox jumps over the lazy dog and then runs away from all of it in 2024"
    rows = [(1, f"{line}\nfirst line that nobody else has got\n"), (2, line.upper() + "!\nshort one"),
            (3, line.replace("2024", "1999")), (4, None), (5, ""), (6, "short one"), (7, "a\n\nb")]
    docs = spark.createDataFrame(rows, "doc_id int, text string").selectExpr("*", "1 as row", "2 as gone").coalesce(1)
    got = {r.doc_id: r for r in lines.drop_repeated_lines(docs).collect()}
    assert {k: r.text for k, r in got.items()} == {
        1: rows[0][1], 2: "short one", 3: "", 4: None, 5: "", 6: "", 7: "a\n\nb"}
    assert (got[2].n_lines, got[2].n_removed, got[2].row, got[2].gone) == (2, 1, 1, 2)
    assert lines.drop_repeated_lines(docs.limit(0)).count() == 0


def test_lines_of_any_length_lose_their_copies(spark):
    rows = [(1, "one\n---\n今天天气很好我们去公园散步吧\n"), (2, "One!\n---\n今天天气很好我们去公园跑步吧\nkept"),
            (3, "今天天气很好我们去公园散步吧")]
    got = lines.drop_repeated_lines(spark.createDataFrame(rows, "doc_id int, text string").coalesce(1)).orderBy("doc_id")
    assert [r.text for r in got.collect()] == [rows[0][1], "---\nkept", ""]


def test_long_lines_go_or_stay_whole(spark):
    rows, want = [], []
    for size in (1_003, 1_900, 9_000):
        base = prose(size, 3000).replace("\n", " ")[:size]
        near = base.replace(base.split()[100], "other", 1)
        mixed = base[:size // 2] + prose(size + 1, 3000).replace("\n", " ")[:size - size // 2]
        rows += [(len(rows) + k, text) for k, text in enumerate((base, base + "\n", near, mixed))]
        want += [(1, base), (1, ""), (1, ""), (1, mixed)]
    got = lines.drop_repeated_lines(spark.createDataFrame(rows, "doc_id int, text string").coalesce(1)).orderBy("doc_id")
    assert [(r.n_lines, r.text) for r in got.collect()] == want


def test_lines_of_any_length_are_compared_by_edits(spark):
    rows = []
    for n in (500, 1500):
        words_of = prose(n, n).replace("\n", " ").split(" ")
        rows += [(len(rows), " ".join(words_of)), (len(rows) + 1, " ".join(words_of[n // 2:] + words_of[:n // 2]))]
    assert len(rows[0][1]) < 4_000 < len(rows[2][1])
    got = lines.drop_repeated_lines(spark.createDataFrame(rows, "doc_id int, text string"))
    assert [r.n_removed for r in got.collect()] == [0] * 4  # swapped halves have the same words, but far apart


def test_lines_that_share_only_short_words_are_not_compared():
    rows = [" ".join(["the", "of", "and", "to", "in", "that", *(f"{x}{chr(97 + n % 26)}{chr(97 + n // 26)}" for x in (
        "walnut", "harbor", "silver", "planet", "window", "copper"))]) for n in range(400)]
    batch = pa.record_batch([pa.array(range(len(rows)), pa.int64()), pa.array(rows)], ["row", "text"])
    blocks = Counter(b for part in line_prints(iter([batch])) for found in part["blocks"].to_pylist() for b in set(found))
    assert len(blocks) > 2 * len(rows) and max(blocks.values()) == 1


def edit_distance(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last = [i]
        for j, y in enumerate(b, 1):
            last.append(min(row[j] + 1, last[-1] + 1, row[j - 1] + (x != y)))
        row = last
    return row[-1]


def test_near_lines_equal_edit_distances(spark):
    rows, want = [], []
    for n in range(5, 41):
        for seed in range(3):
            line = prose(1000 * seed + n, n).replace("\n", " ")
            words_of = line.split(" ")
            for k in range(1 + (n > 12 and seed)):  # one to three changed words
                words_of[(7 * seed + n // 2 + 5 * k) % n] = "other"
            near = " ".join(words_of)
            rows += [(len(rows), line), (len(rows) + 1, near)]
            want += [0, int(edit_distance(line, near) <= 0.2 * max(len(line), len(near)))]
    got = lines.drop_repeated_lines(spark.createDataFrame(rows, "doc_id int, text string").coalesce(1)).orderBy("doc_id")
    assert [r.n_removed for r in got.collect()] == want and sum(want) > 80
