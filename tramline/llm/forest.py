"""Disjoint sets over the rows of one task."""

from __future__ import annotations


class Forest:
    """Rows 0 to n-1 in disjoint sets; the smallest row of a set is its root."""

    def __init__(self, n: int):
        self.above = list(range(n))

    def root(self, i: int) -> int:
        above = self.above
        while above[i] != i:
            above[i] = i = above[above[i]]
        return i

    def join(self, i: int, j: int) -> None:
        i, j = self.root(i), self.root(j)
        self.above[max(i, j)] = min(i, j)
