"""Plan sequence packing from a histogram of item lengths (based on Krell et al., 2021).

A pattern is a tuple of lengths that fit into one sequence. The histogram has one bin per length from 0 to the
sequence capacity, so the cost of planning is independent of corpus size.
"""

from bisect import bisect_left, insort
from collections import Counter
from typing import NamedTuple

import numpy as np

_SAMPLES_PER_LENGTH = 6
_SOLVER_STEPS = 40


class Pack(NamedTuple):
    """``repeats`` sequences, each holding ``copies`` items of ``length`` for every ``(length, copies)`` in ``content``."""

    content: tuple[tuple[int, int], ...]
    repeats: int


def plan_packs(histogram: np.ndarray, max_depth: int) -> list[Pack]:
    """Return packs that cover the histogram exactly: fitted patterns first, then best-fit packs for the residual."""
    patterns, repeats = fit_repeats(
        generate_full_patterns(histogram, max_depth), histogram
    )
    packs, residual = round_repeats(patterns, repeats, histogram)
    return packs + pack_best_fit(residual)


def generate_full_patterns(histogram: np.ndarray, max_depth: int) -> np.ndarray:
    """Generate patterns that fill a sequence exactly, as zero-padded rows of up to ``max_depth`` observed lengths.

    All patterns of one or two lengths are enumerated. There are too many deeper patterns, so a few are sampled per
    length and depth, with the other lengths drawn from the histogram using a fixed seed.
    """
    capacity = len(histogram) - 1
    lengths = np.flatnonzero(histogram)
    cumulative_counts = np.cumsum(histogram)
    rng = np.random.default_rng(0)
    valid_patterns = [np.zeros((0, max_depth), np.int64)]
    for depth in range(2, max_depth + 1):
        first_lengths = (
            lengths if depth == 2 else np.repeat(lengths, _SAMPLES_PER_LENGTH)
        )
        patterns = np.zeros((len(first_lengths), max_depth), np.int64)
        patterns[:, 0] = first_lengths
        for column in range(1, depth - 1):
            eligible_counts = cumulative_counts[capacity - patterns.sum(axis=1)]
            sampled_lengths = np.searchsorted(
                cumulative_counts,
                rng.random(len(first_lengths)) * eligible_counts,
                side="right",
            )
            patterns[:, column] = np.where(eligible_counts > 0, sampled_lengths, 0)
        patterns[:, depth - 1] = free_space = capacity - patterns.sum(axis=1)
        valid_patterns.append(patterns[(free_space == 0) | (histogram[free_space] > 0)])
    return np.unique(np.sort(np.concatenate(valid_patterns), axis=1), axis=0)


def fit_repeats(
    patterns: np.ndarray, histogram: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Fit the patterns' repeat counts to the histogram by non-negative least squares.

    Squared errors are weighted by the inverse count and minimised by multiplicative updates (Daube-Witherspoon and
    Muehllehner, 1986). These produce many small repeat counts that would round to zero, so the lower-scoring half of
    the patterns is pruned and the rest refitted, until there are no more patterns than distinct lengths.
    """
    weights = np.divide(1, histogram, out=np.zeros(len(histogram)), where=histogram > 0)
    repeats = np.ones(len(patterns))
    max_patterns = np.count_nonzero(histogram)
    while len(patterns):
        pattern_depths = (patterns > 0).sum(axis=1)
        for _ in range(_SOLVER_STEPS):
            fitted_counts = np.bincount(
                patterns.ravel(), np.repeat(repeats, patterns.shape[1]), len(histogram)
            )
            repeats *= pattern_depths / (weights * fitted_counts)[patterns].sum(axis=1)
        if len(patterns) <= max_patterns:
            break
        # Score each pattern by its rarest length, so the only pattern covering a rare length ranks high.
        scores = repeats * weights[patterns].max(axis=1)
        top_indices = np.argsort(-scores, kind="stable")[
            : max(len(patterns) // 2, max_patterns)
        ]
        patterns = patterns[top_indices]
        repeats = repeats[top_indices]
    return patterns, repeats


def round_repeats(
    patterns: np.ndarray, repeats: np.ndarray, histogram: np.ndarray
) -> tuple[list[Pack], np.ndarray]:
    """Round each repeat count, capped by the items still available. Return the packs and the residual histogram."""
    packs, residual = [], histogram.copy()
    for index in np.argsort(-repeats, kind="stable"):
        content = tuple(
            Counter(
                length for length in patterns[index, ::-1].tolist() if length
            ).items()
        )
        count = int(
            min(
                round(repeats[index]),
                *(residual[length] // copies for length, copies in content)
            )
        )
        if count:
            packs.append(Pack(content, count))
            for length, copies in content:
                residual[length] -= copies * count
    return packs, residual


def pack_best_fit(histogram: np.ndarray) -> list[Pack]:
    """Run best-fit decreasing bin packing, processing equal-length items and identical sequences in bulk."""
    capacity = len(histogram) - 1
    packs_by_space: list[tuple[int, Pack]] = []
    for length in np.flatnonzero(histogram)[::-1].tolist():
        remaining = int(histogram[length])
        while remaining:
            best_index = bisect_left(packs_by_space, (length,))
            free_space, pack = (
                packs_by_space.pop(best_index)
                if best_index < len(packs_by_space)
                else (capacity, Pack((), remaining))
            )
            copies = min(free_space // length, remaining)
            sequence_count = min(pack.repeats, remaining // copies)
            remaining -= copies * sequence_count
            insort(
                packs_by_space,
                (
                    free_space - copies * length,
                    Pack((*pack.content, (length, copies)), sequence_count),
                ),
            )
            if pack.content and sequence_count < pack.repeats:
                insort(
                    packs_by_space,
                    (free_space, Pack(pack.content, pack.repeats - sequence_count)),
                )
    return [pack for _, pack in packs_by_space]
