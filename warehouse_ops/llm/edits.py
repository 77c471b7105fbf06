"""Edit distance of texts within a bound, by bit-parallel dynamic programming (Myers 1999, Hyyrö 2003)."""

from __future__ import annotations

import pandas as pd
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType


def _common(x: str, y: str) -> int:
    """Length of the common start of two texts."""
    low, high = 0, min(len(x), len(y))
    while low < high:
        middle = (low + high + 1) // 2
        if x[low:middle] == y[low:middle]:
            low = middle
        else:
            high = middle - 1
    return low


def within(x: str, y: str, most: int) -> bool:
    """Whether at most ``most`` characters need to be inserted, deleted or replaced to turn ``x`` into ``y``."""
    start = _common(x, y)
    x, y = x[start:], y[start:]
    end = _common(x[::-1], y[::-1])
    x, y = x[:len(x) - end], y[:len(y) - end]
    if max(len(x), len(y)) <= most:
        return True
    if abs(len(x) - len(y)) > most:
        return False
    places: dict[str, int] = {}
    for k, letter in enumerate(x):
        places[letter] = places.get(letter, 0) | 1 << k
    every, last = (1 << len(x)) - 1, len(x) - 1
    up, down, distance = every, 0, len(x)
    for left, letter in zip(range(len(y) - 1, -1, -1), y):
        equal = places.get(letter, 0)
        diagonal = ((equal & up) + up ^ up) | equal | down
        rises, falls = down | (diagonal | up) & every ^ every, up & diagonal
        distance += (rises >> last & 1) - (falls >> last & 1)
        if distance - left > most:
            return False
        rises = rises << 1 | 1
        equal |= down
        up, down = (falls << 1 | (equal | rises) & every ^ every) & every, rises & equal
    return distance <= most


@F.pandas_udf(BooleanType())
def edits_within(x: pd.Series, y: pd.Series, most: pd.Series) -> pd.Series:
    return pd.Series([within(a, b, int(k)) for a, b, k in zip(x, y, most)], dtype=bool)
