"""Cutting-stock plans: which mixes of piece lengths fill sequences with little waste.

The input is a histogram of lengths, so the work depends on the sequence size alone and not
on the number of documents.
"""

from __future__ import annotations

import numpy as np


def best_fill(values: np.ndarray, size: int) -> tuple[float, np.ndarray]:
    """Knapsack: the most valuable multiset of lengths that fits ``size``.

    ``values[l]`` is the worth of a piece of length ``l``; 0 means that there is none.
    Returns the worth and how many pieces of each length are taken.
    """
    best = np.zeros(size + 1)
    choice = np.zeros(size + 1, np.int64)  # 0: a unit of room stays empty
    for room in range(1, size + 1):
        totals = values[1 : room + 1] + best[room - 1 :: -1]
        length = int(totals.argmax()) + 1
        if values[length] > 0 and totals[length - 1] > best[room - 1] + 1e-12:
            best[room], choice[room] = totals[length - 1], length
        else:
            best[room] = best[room - 1]
    taken, room = np.zeros(size + 1, np.int64), size
    while room:
        taken[choice[room]] += 1
        room -= max(1, choice[room])
    taken[0] = 0
    return float(best[size]), taken


def fractional_plan(counts: np.ndarray, size: int, gap: float, steps: int) -> list[tuple[np.ndarray, float]]:
    """Linear program over patterns, solved by column generation.

    Minimises the number of sequences that hold ``counts[l]`` pieces of each length ``l``. The
    simplex basis starts with pairs of lengths that fill a sequence exactly; ``best_fill``
    prices further patterns until the plan is within ``gap`` of its lower bound.
    """
    lengths = np.flatnonzero(counts)
    row = {int(length): k for k, length in enumerate(lengths)}
    basis, inverse = np.zeros((2, len(lengths), len(lengths)))
    for length, k in row.items():
        pair = row.get(size - length)
        if pair is not None and (counts[length], length) < (counts[size - length], size - length):
            each = size // (size - length)  # the longer list of the two also has patterns of its own
            basis[[k, pair], k] = 1
            inverse[k, k], inverse[pair, k] = 1, -1 / each
        else:
            basis[k, k] = size // length
            inverse[k, k] = 1 / basis[k, k]
    uses = (inverse * counts[lengths]).sum(axis=1)
    for _ in range(steps):
        worth = inverse.sum(axis=0)
        values = np.zeros(size + 1)
        values[lengths] = np.maximum(worth, 0)
        most, taken = best_fill(values, size)
        if most <= 1 + gap:  # the plan divided by this worth is a lower bound
            break
        change = (inverse * taken[lengths]).sum(axis=1)
        usable = change > 1e-9
        ratios = np.where(usable, uses / np.where(usable, change, 1), np.inf)
        leaving = int(ratios.argmin())
        amount = ratios[leaving]
        uses = np.maximum(uses - amount * change, 0)
        uses[leaving] = amount
        basis[:, leaving] = taken[lengths]
        pivot = inverse[leaving] / change[leaving]
        inverse -= np.outer(change, pivot)
        inverse[leaving] = pivot
    plan = []
    for k in np.flatnonzero(uses > 1e-9):
        pattern = np.zeros(size + 1, np.int64)
        pattern[lengths] = np.rint(basis[:, k])
        plan.append((pattern, float(uses[k])))
    return plan


def whole_plan(counts: np.ndarray, size: int, gap: float = 0.001, steps: int = 3000) -> tuple[list[tuple[np.ndarray, int]], np.ndarray]:
    """Patterns with whole numbers of uses, and the counts of pieces that they leave over.

    The fractional uses are rounded down; then each pattern, the largest fraction first, is
    used once more where its pieces are still there.
    """
    rest = counts.astype(np.int64).copy()
    if not rest.any():
        return [], rest
    plan = []
    for pattern, uses in sorted(fractional_plan(rest, size, gap, steps), key=lambda x: x[1] % 1, reverse=True):
        plan.append([pattern, int(uses + 1e-6)])
    for part in plan:
        part[1] = min(part[1], int((rest[part[0] > 0] // part[0][part[0] > 0]).min()))
        rest -= part[0] * part[1]
    for part in plan:
        if (part[0] @ np.arange(size + 1)) == size and (part[0] <= rest).all():
            part[1] += 1
            rest -= part[0]
    return [(pattern, uses) for pattern, uses in plan if uses], rest
