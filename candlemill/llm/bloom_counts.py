"""A log-frequency Bloom filter (Talbot and Osborne, 2007), split into independently built shards.

Each count is quantised to a level, and its key is inserted once for each level up to that one. A lookup recovers the
count by probing successive levels until one misses, so false positives can only overestimate it. All bits of an entry
are in the same 64-bit cell, so each probe takes a single memory read.
"""

from typing import NamedTuple

import numpy as np

from candlemill.llm.words import GOLDEN_GAMMA, mix64

_BITS_SET_PER_ENTRY = 4


class Codebook(NamedTuple):
    """Quantisation codebook. Level ``i`` covers counts from ``floors[i]`` up to the next floor; level 0 is count 0."""

    floors: np.ndarray

    @classmethod
    def logarithmic(cls, base: float) -> "Codebook":
        if base <= 1:
            raise ValueError("The base of the quantisation must exceed 1.")
        powers = base ** np.arange(int(62 / np.log2(base)))
        return cls(np.unique(np.append(np.ceil(powers), 0).astype(np.int64)))

    def levels(self, counts: np.ndarray) -> np.ndarray:
        return np.searchsorted(self.floors, counts, side="right") - 1

    def counts(self, levels: np.ndarray) -> np.ndarray:
        """Return the midpoint of each level's count range."""
        return ((self.floors[:-1] + self.floors[1:] - 1) / 2).take(levels, mode="clip")


def get_shard_ids(keys: np.ndarray, num_shards: int) -> np.ndarray:
    """Return each key's shard id. Keys are range-partitioned, so sorting by key also sorts by shard."""
    return ((keys >> 32) * np.uint64(num_shards) >> 32).view(np.int64)


def _get_cells_and_masks(
    keys: np.ndarray, level: int, cell_counts: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the cell index and bit mask for each key at the given level."""
    hashes = mix64(keys + np.uint64(level * int(GOLDEN_GAMMA) % 2**64))
    masks = np.zeros_like(hashes)
    for i in range(_BITS_SET_PER_ENTRY):
        masks |= np.uint64(1) << (hashes >> 6 * i & 63)
    return ((hashes >> 32) * cell_counts >> 32).view(np.int64), masks


def build_bloom_filter(
    keys: np.ndarray, levels: np.ndarray, bits_per_entry: int
) -> np.ndarray:
    """Build one shard's filter, sized by its entry count so that the false positive rate is the same for any corpus."""
    cells = np.zeros(int(levels.sum()) * bits_per_entry // 64 + 1, np.uint64)
    for level in range(1, int(levels.max(initial=0)) + 1):
        keys = keys[levels >= level]
        levels = levels[levels >= level]
        np.bitwise_or.at(
            cells, *_get_cells_and_masks(keys, level, np.uint64(len(cells)))
        )
    return cells


def probe_levels(
    cells: np.ndarray,
    keys: np.ndarray,
    starts: np.ndarray,
    ends: np.ndarray,
    max_level: int,
) -> np.ndarray:
    """Look up each key's level, up to ``max_level``. The shard for key ``i`` is ``cells[starts[i]:ends[i]]``."""
    levels = np.zeros(len(keys), np.int16)
    shard_sizes = (ends - starts).astype(np.uint64)
    active_indices = np.flatnonzero(shard_sizes)
    for level in range(1, max_level + 1):
        offsets, masks = _get_cells_and_masks(
            keys[active_indices], level, shard_sizes[active_indices]
        )
        active_indices = active_indices[
            cells[starts[active_indices] + offsets] & masks == masks
        ]
        if not len(active_indices):
            break
        levels[active_indices] = level
    return levels
