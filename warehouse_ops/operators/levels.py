"""Cut a series into periods of steady level: optimal partitioning with pruned starts.

Killick et al., "Optimal detection of changepoints with a linear computational cost" (2012),
with distances from the median, so that a few odd values don't move a period's level.
"""

from __future__ import annotations

from heapq import heappush, heappushpop


class _Spread:
    """Sum of the distances from the median of all values added so far."""

    def __init__(self, start: int) -> None:
        self.start = start
        self.low, self.high = [], []  # the smaller half, negated, and the greater half
        self.low_sum = self.high_sum = 0.0

    def add(self, value: float) -> float:
        if len(self.low) > len(self.high):
            moved = -heappushpop(self.low, -value)
            heappush(self.high, moved)
            self.low_sum, self.high_sum = self.low_sum + value - moved, self.high_sum + moved
            return self.high_sum - self.low_sum
        moved = heappushpop(self.high, value)
        heappush(self.low, -moved)
        self.low_sum, self.high_sum = self.low_sum + moved, self.high_sum + value - moved
        return self.high_sum - self.low_sum - self.low[0]  # an odd number: the median itself is in ``low``


def cut_levels(values: list[float], penalty: float) -> list[int]:
    """First positions of the periods for which all distances plus ``penalty`` per period are least."""
    least, begins, spreads = [0.0], [], []
    for at, value in enumerate(values):
        spreads.append(_Spread(at))
        totals = [least[s.start] + s.add(value) for s in spreads]
        best = min(range(len(totals)), key=totals.__getitem__)
        least.append(totals[best] + penalty)
        begins.append(spreads[best].start)
        # a start that is no better than beginning anew after this value never will be
        spreads = [s for s, total in zip(spreads, totals) if total < least[-1]]
    starts, at = [], len(values)
    while at:
        at = begins[at - 1]
        starts.append(at)
    return starts[::-1]
