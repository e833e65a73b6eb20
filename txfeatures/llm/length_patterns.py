"""Which lengths to put together so that pieces fill sequences of a fixed size.

Works on the number of pieces of each length alone, so its cost depends on the sequence size and not on the
number of pieces.

Patterns are sets of one to three lengths that fill a sequence exactly. How often to repeat each is a
non-negative least-squares fit of the patterns to the length histogram. All patterns together are too many to fit
at once, so those that would help most are added in turns. Repeat counts are then rounded down, and the pieces
left over are packed longest first into the fullest sequence that still has room, equal ones in bulk.
"""

from __future__ import annotations

import numpy as np

TURNS, STEPS = 12, 200


def helpful_patterns(gain: np.ndarray, present: np.ndarray) -> np.ndarray:
    """For each present length, the exact pattern with it that has the greatest sum of gains (0 stands for no piece)."""
    size = len(gain) - 1
    lengths = np.arange(size + 1)
    gain = np.where(present, gain, -np.inf)
    gain[0] = 0
    third = size - lengths[:, None] - lengths[None, :]
    rest = np.where(third >= 0, gain[None, :] + gain[np.maximum(third, 0)], -np.inf)
    second = rest.argmax(axis=1)
    useful = np.flatnonzero((gain + rest[lengths, second] > 1e-6) & (lengths > 0))
    return np.sort(np.stack([useful, second[useful], size - useful - second[useful]], axis=1), axis=1)


def fit_patterns(counts: np.ndarray, turns: int = TURNS, steps: int = STEPS) -> tuple[np.ndarray, np.ndarray]:
    """Patterns (rows of three lengths) and how often to repeat each, by non-negative least squares.

    A missing or surplus piece weighs as much as its length, since short pieces find a place anywhere.
    """
    size = len(counts) - 1
    weight = (np.arange(size + 1) / size) ** 2
    patterns, repeats = np.zeros((0, 3), np.int64), np.zeros(0)
    missing = counts.astype(float)
    for _ in range(turns):
        both = np.concatenate([patterns, helpful_patterns(weight * missing, counts > 0)])
        known = len(patterns)
        patterns, first = np.unique(both, axis=0, return_index=True)
        repeats = np.where(first < known, np.append(repeats, 0.0)[np.minimum(first, known)], 0.0)
        if not len(patterns):
            break
        flat = patterns.ravel()
        covered = lambda x: np.bincount(flat, np.repeat(x, 3), size + 1)
        rate = 1 / (np.bincount(flat, minlength=size + 1) * weight)[patterns].sum(axis=1).max()
        ahead, pace = repeats, 1.0
        for _ in range(steps):  # accelerated projected gradient
            slope = (weight * (covered(ahead) - counts))[patterns].sum(axis=1)
            new, next_pace = np.maximum(ahead - rate * slope, 0), (1 + (1 + 4 * pace * pace) ** 0.5) / 2
            ahead, repeats, pace = new + (pace - 1) / next_pace * (new - repeats), new, next_pace
        missing = counts - covered(repeats)
    return patterns, repeats


def best_fit(counts: np.ndarray) -> list[tuple[dict[int, int], int]]:
    """Pack all pieces, longest first, each into the fullest sequence with room for it; equal steps are taken at once."""
    size = len(counts) - 1
    by_room: list[list[tuple[dict[int, int], int]]] = [[] for _ in range(size + 1)]
    by_room[size].append(({}, int(counts.sum())))
    has_any = np.array([bool(x) for x in by_room])
    for length in np.flatnonzero(counts)[::-1].tolist():
        left = int(counts[length])
        while left:
            room = length + int(np.argmax(has_any[length:]))
            content, n = by_room[room].pop()
            each = min(room // length, left)
            taken = min(n, left // each)
            if taken < n:
                by_room[room].append((content, n - taken))
            by_room[room - each * length].append((content | {length: each}, taken))
            has_any[room], has_any[room - each * length] = bool(by_room[room]), True
            left -= each * taken
    return [(content, n) for group in by_room for content, n in group if content]


def plan_sequences(counts: np.ndarray) -> list[tuple[dict[int, int], int]]:
    """Sequences that hold exactly the pieces of ``counts`` (pieces by length, from 0 to the sequence size).

    Each entry is the number of pieces per length in one sequence, and how many sequences are filled like it.
    """
    left, plan = counts.astype(np.int64), []
    patterns, repeats = fit_patterns(left)
    for i in np.argsort(-repeats, kind="stable").tolist():
        lengths = [n for n in patterns[i].tolist() if n]
        content = {n: lengths.count(n) for n in lengths}
        times = min([int(repeats[i]), *(int(left[n]) // k for n, k in content.items())])
        if times:
            plan.append((content, times))
            for n, k in content.items():
                left[n] -= k * times
    return plan + best_fit(left)
