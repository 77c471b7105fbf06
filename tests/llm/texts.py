"""Small made-up corpora for the operator tests."""

from __future__ import annotations

import random
import re

WORD = re.compile("[^\x20\x09-\x0d]+")


def words(text: str | None) -> list[str]:
    return WORD.findall(text or "")


def prose(seed: int, n: int) -> str:
    """Made-up prose of ``n`` words, a line end after every twelfth."""
    rng = random.Random(seed)
    made = ["".join(rng.choice(("ka", "lo", "mi", "ren", "sto", "ve", "zu")) for _ in range(rng.randint(1, 4)))
            for _ in range(n)]
    return "".join(w + ("\n" if k % 12 == 11 else " ") for k, w in enumerate(made)).strip()


def changed(text: str, every: int) -> str:
    """``text`` with each ``every``-th word replaced."""
    return " ".join("changed" if k % every == every - 1 else w for k, w in enumerate(text.split(" ")))


def corpus() -> list[tuple[int | None, str | None, str | None]]:
    """``(doc_id, text, source)`` with copies, near copies, repeats, nulls, empty and long texts."""
    base, other = prose(1, 120), prose(2, 90)
    return [
        (1, base, "a"), (2, base, "a"), (3, changed(base, 100), "b"), (4, changed(base, 9), "b"), (5, other, None),
        (6, None, "a"), (7, "", "a"), (8, " \t\n ", None), (9, "one", "b"), (10, "one two three four", "b"),
        (None, prose(3, 60), "c"), (11, prose(4, 4000), "c"), (12, prose(5, 30) + "\n" + other, "a"),
        (12, prose(6, 40), "a"), (13, "É" + "漢字 " * 30 + "'s don't  　x", "é"), (1, base, "a"),
        (14, "same line of several words here\n" * 6, "b")]
