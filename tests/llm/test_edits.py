"""Bounded edit distance against the plain table."""

from __future__ import annotations

import random

from warehouse_ops.llm.edits import within

from .test_duplicates import edit_distance


def test_bounded_edits_equal_the_plain_table():
    draw = random.Random(5)
    for _ in range(1500):
        x = "".join(draw.choices("abcé", k=draw.randrange(90)))
        y = list(x) if draw.random() < 0.8 else draw.choices("abcé", k=draw.randrange(90))
        for _ in range(draw.randrange(12)):
            at = draw.randrange(len(y) + 1)
            y[at:at + draw.randrange(2)] = draw.choices("abcé", k=draw.randrange(2))
        distance = edit_distance(x, "".join(y))
        for most in {0, max(distance - 1, 0), distance, distance + 1}:
            assert within(x, "".join(y), most) == (distance <= most), (x, y, most)
