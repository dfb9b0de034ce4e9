"""Plan which chunk lengths to pack into each sequence, using only a length histogram.

Implements non-negative least-squares histogram packing (Krell et al., 2021). Runtime and plan size
are bounded by the window size, regardless of the size of the corpus.
"""

from collections import Counter
from collections.abc import Iterator

import numpy as np

PackingPattern = tuple[Counter, int]
"""The number of chunks of each length in a sequence, and the number of such sequences."""

_SOLVER_STEPS = 60


def plan_patterns(histogram: np.ndarray) -> list[PackingPattern]:
    """Return patterns that use each chunk once, given counts for lengths 0 to the window size."""
    combinations = exact_fit_combinations(histogram)
    repeats = _round_with_carry(solve_repeats(combinations, histogram))
    selected = np.flatnonzero(repeats)
    remaining = histogram.copy()
    patterns = [
        _allocate_pattern(remaining, Counter(filter(None, lengths)), max_repeats)
        for lengths, max_repeats in zip(
            combinations[:, selected].T.tolist(), repeats[selected].tolist()
        )
    ]
    return [pattern for pattern in patterns if pattern[1]] + list(
        _greedy_patterns(remaining)
    )


def exact_fit_combinations(histogram: np.ndarray) -> np.ndarray:
    """Return all combinations of up to three observed lengths that fill the window exactly.

    Each column is one combination. A zero means no chunk.
    """
    window = len(histogram) - 1
    is_usable = histogram > 0
    is_usable[0] = True
    columns = []
    for shortest in np.flatnonzero(is_usable[: window // 3 + 1]):
        middle = np.arange(shortest, (window - shortest) // 2 + 1)
        middle = middle[is_usable[middle] & is_usable[window - shortest - middle]]
        columns.append(
            [np.full_like(middle, shortest), middle, window - shortest - middle]
        )
    return np.concatenate(columns, axis=1)


def solve_repeats(combinations: np.ndarray, histogram: np.ndarray) -> np.ndarray:
    """Find repeats ``x >= 0`` that minimise ``|Ax - histogram|``, where A counts the lengths used.

    Each multiplicative update ``x * A'b / A'Ax`` reduces the error and keeps x non-negative
    (Daube-Witherspoon and Muehllehner, 1986). A has up to ``window ** 2 / 12`` columns and is
    never built explicitly.
    """
    target = histogram.astype(float)[combinations].sum(axis=0)
    repeats = np.ones(combinations.shape[1])
    for _ in range(_SOLVER_STEPS):
        used_counts = sum(
            np.bincount(lengths, repeats, len(histogram)) for lengths in combinations
        )
        used_counts[0] = 0
        repeats *= target / sum(used_counts[lengths] for lengths in combinations)
    return repeats


def _round_with_carry(repeats: np.ndarray) -> np.ndarray:
    """Round with the error carried forward, so that many small fractions are not all lost."""
    return np.diff(np.rint(np.cumsum(repeats)), prepend=0).astype(np.int64)


def _allocate_pattern(
    remaining: np.ndarray, length_counts: Counter, max_repeats: int
) -> PackingPattern:
    """Allocate chunks for up to ``max_repeats`` sequences, decrementing ``remaining`` in place."""
    repeats = int(
        min(
            max_repeats,
            *(remaining[length] // count for length, count in length_counts.items()),
        )
    )
    for length, count in length_counts.items():
        remaining[length] -= repeats * count
    return length_counts, repeats


def _greedy_patterns(remaining: np.ndarray) -> Iterator[PackingPattern]:
    """Pack the longest chunks first, finishing each sequence with an exact-fit pair if possible."""
    while remaining.any():
        available = remaining.copy()
        capacity = len(remaining) - 1
        length_counts = Counter()
        while len(candidates := np.flatnonzero(available[: capacity + 1])):
            length = int(candidates[-1])
            pair_lengths = candidates[
                available[capacity - candidates] > (2 * candidates == capacity)
            ]
            if length_counts and length < capacity and len(pair_lengths):
                length = int(pair_lengths[-1])
            count = int(min(available[length], max(1, capacity // length - 1)))
            length_counts[length] += count
            available[length] -= count
            capacity -= length * count
        yield _allocate_pattern(remaining, length_counts, remaining.max())
