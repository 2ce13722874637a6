"""How to fill rolls of one width from pieces of given widths with little waste.

The linear program over all ways to fill one roll (patterns) is solved by
column generation: it starts from one pattern per width, and a knapsack
over the current prices finds the pattern that would save most, until
none saves anything. Its size depends on the number of widths alone, not
on how many pieces there are.
"""

from __future__ import annotations

import numpy as np

SAVES = 1e-7


def best_pattern(prices: np.ndarray, room: int) -> tuple[float, np.ndarray]:
    """The pieces of total width at most ``room`` with the highest total price; ``prices[i]`` is for width i + 1."""
    value, last = np.zeros(room + 1), np.zeros(room + 1, np.int64)
    for width in range(1, room + 1):
        n = min(width, len(prices))
        totals = prices[:n] + value[width - n : width][::-1]
        i = int(totals.argmax())
        if totals[i] > value[width - 1] + 1e-12:
            value[width], last[width] = totals[i], i + 1
        else:
            value[width] = value[width - 1]
    pattern, left = np.zeros(len(prices), np.int64), room
    while left > 0:
        if last[left]:
            pattern[last[left] - 1] += 1
            left -= last[left]
        else:
            left -= 1
    return float(value[room]), pattern


def solve(counts: np.ndarray, room: int) -> tuple[np.ndarray, np.ndarray]:
    """Patterns (one a column) and how often to use each, to cover ``counts[i]`` pieces of width i + 1."""
    n = len(counts)
    columns = np.diag([room // (i + 1) for i in range(n)]).astype(float)
    inverse = np.diag(1 / columns.diagonal())
    uses = inverse @ counts
    for _ in range(40 * n):  # each step improves the plan or leaves it as good; any step's plan is valid
        gain, pattern = best_pattern(np.maximum(inverse.sum(axis=0), 0), room)
        if gain <= 1 + SAVES:
            break
        change = inverse @ pattern
        able = change > 1e-9
        ratios = np.where(able, uses / np.where(able, change, 1), np.inf)
        out = int(ratios.argmin())
        uses = np.maximum(uses - ratios[out] * change, 0)
        uses[out] = ratios[out]
        columns[:, out] = pattern
        pivot = inverse[out] / change[out]
        inverse -= np.outer(change, pivot)
        inverse[out] = pivot
    return columns.astype(np.int64), uses


def plan(counts: np.ndarray, room: int) -> list[tuple[int, np.ndarray]]:
    """Whole numbers of patterns that hold every piece exactly once, as (uses, pieces by width).

    The program's uses are rounded down. The few pieces that this leaves
    over, at most some for each width, are put where they fit, widest
    first.
    """
    columns, uses = solve(counts.astype(float), room)
    left, rolls = counts.astype(np.int64).copy(), []
    for j in np.argsort(-uses):
        column = columns[:, j]
        held = column > 0
        times = int(min(np.floor(uses[j] + 1e-6), (left[held] // column[held]).min()))
        if times > 0:
            rolls.append((times, column))
            left -= times * column
    while left.any():
        pattern, free = np.zeros_like(left), room
        for i in np.flatnonzero(left)[::-1]:
            take = min(left[i], free // (i + 1))
            pattern[i] += take
            free -= take * (i + 1)
        times = int((left[pattern > 0] // pattern[pattern > 0]).min())
        rolls.append((times, pattern))
        left -= times * pattern
    return rolls
