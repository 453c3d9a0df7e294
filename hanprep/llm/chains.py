"""Collinear chains of matching places between two sequences."""

from __future__ import annotations

import numpy as np

GAP_COST = 0.5


class _PrefixMaximum:
    """A Fenwick tree of (value, number) pairs that answers prefix maxima."""

    def __init__(self, size: int) -> None:
        self._tree: list[tuple[float, int]] = [(float("-inf"), -1)] * (size + 1)

    def put(self, at: int, value: tuple[float, int]) -> None:
        at += 1
        while at < len(self._tree):
            if value > self._tree[at]:
                self._tree[at] = value
            at += at & -at

    def best_before(self, at: int) -> tuple[float, int]:
        best = (float("-inf"), -1)
        while at > 0:
            best = max(best, self._tree[at])
            at -= at & -at
        return best


def matching_runs(x: np.ndarray, y: np.ndarray, reach: int) -> np.ndarray:
    """Join matches on one diagonal at most ``reach`` apart.

    Returns rows of first x, first y, last x and last y, in order of x.
    """
    order = np.lexsort((x, x - y))
    x, y = x[order], y[order]
    new = np.r_[True, (np.diff(x - y) != 0) | (np.diff(x) > reach)]
    first = np.flatnonzero(new)
    last = np.r_[first[1:], len(x)] - 1
    runs = np.c_[x[first], y[first], x[last], y[last]]
    return runs[np.lexsort((runs[:, 1], runs[:, 0]))]


def best_chains(runs: np.ndarray, weight: int, gap_cost: float = GAP_COST) -> list[np.ndarray]:
    """Disjoint chains of runs that follow each other in both sequences.

    A run adds its length plus ``weight``; skipped places cost ``gap_cost``
    each, half for either sequence.  Chains come best first.
    """
    half = gap_cost / 2
    ranks = np.unique(runs[:, [1, 3]], return_inverse=True)[1].reshape(-1, 2)
    tree = _PrefixMaximum(int(ranks.max()) + 1)
    score, before = [0.0] * len(runs), [-1] * len(runs)
    waiting = sorted(range(len(runs)), key=lambda i: runs[i, 2])
    ready = 0
    for i, (x, y, end_x, end_y) in enumerate(runs.tolist()):
        while runs[waiting[ready], 2] < x:  # runs that end before this one begins
            j = waiting[ready]
            tree.put(int(ranks[j, 1]), (score[j] + half * float(runs[j, 2] + runs[j, 3]), j))
            ready += 1
        value, j = tree.best_before(int(ranks[i, 0]))
        gain = value - half * (x + y)
        score[i] = end_x - x + weight + max(0.0, gain)
        before[i] = j if gain > 0 else -1
    used, chains = [False] * len(runs), []
    for i in sorted(range(len(runs)), key=lambda i: -score[i]):
        chain = []
        while i >= 0 and not used[i]:
            used[i] = True
            chain.append(i)
            i = before[i]
        if chain:
            chains.append(runs[chain[::-1]])
    return chains


def common_length(a: np.ndarray, b: np.ndarray) -> int:
    """Length of the longest common subsequence, row by row."""
    row = np.zeros(len(b) + 1, np.int64)
    for value in a:
        row[1:] = np.maximum.accumulate(np.where(b == value, row[:-1] + 1, row[1:]))
    return int(row[-1])
