"""Vectorised tokenisation and 64-bit hashing of words and word n-grams for batches of texts.

The collision probability for two distinct words or n-grams is about 2^-64.
"""

import re
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

# Token patterns, applied after ASCII lowercasing. Non-ASCII bytes are always treated as word characters.
WHITESPACE_DELIMITED_WORD = re.compile(rb"[^\x20\x09-\x0D]+")
ALPHANUMERIC_WORD = re.compile(rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")

# Small enough for the intermediate arrays to fit in the CPU cache.
SLICE_BYTES = 1 << 19

GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
_LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)


class Ragged(NamedTuple):
    """A ragged array with one row per text, where row ``i`` is ``values[bounds[i]:bounds[i + 1]]``."""

    values: np.ndarray
    bounds: np.ndarray

    @property
    def sizes(self) -> np.ndarray:
        return np.diff(self.bounds)

    def owners(self) -> np.ndarray:
        """Return the row index of each value."""
        return np.repeat(np.arange(len(self.bounds) - 1), self.sizes)

    def places(self) -> np.ndarray:
        """Return the position of each value within its row."""
        return np.arange(len(self.values)) - np.repeat(self.bounds[:-1], self.sizes)

    def runs(self) -> Iterator[np.ndarray]:
        bounds = self.bounds.tolist()
        return (self.values[start:end] for start, end in zip(bounds, bounds[1:]))

    def sums(self, amounts: np.ndarray, dtype: type | None = None) -> np.ndarray:
        """Return the per-row sums of ``amounts``, which must align with ``values``."""
        non_empty = self.sizes > 0
        totals = np.zeros(len(non_empty), dtype or amounts.dtype)
        totals[non_empty] = np.add.reduceat(
            amounts, self.bounds[:-1][non_empty], dtype=totals.dtype
        )
        return totals

    def where(self, mask: np.ndarray) -> "Ragged":
        indices = np.flatnonzero(mask)
        return Ragged(self.values[indices], np.searchsorted(indices, self.bounds))

    def distinct(self) -> "Ragged":
        """Return a copy with each row sorted and deduplicated."""
        sorted_rows = Ragged(self.values.copy(), self.bounds)
        for row in sorted_rows.runs():
            row.sort()
        is_first_occurrence = np.ones(len(sorted_rows.values), bool)
        is_first_occurrence[1:] = sorted_rows.values[1:] != sorted_rows.values[:-1]
        is_first_occurrence[self.bounds[:-1][self.sizes > 0]] = True
        return sorted_rows.where(is_first_occurrence)


def bounds_of(sizes: np.ndarray) -> np.ndarray:
    """Convert row sizes to start offsets, followed by the end offset of the last row."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def concat_ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Concatenate ``arange(start, start + size)`` for each (start, size) pair."""
    bounds = bounds_of(sizes)
    return np.arange(bounds[-1]) + np.repeat(starts - bounds[:-1], sizes)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finaliser, a bijective bit mixer, to unsigned 64-bit integers."""
    mixed = values ^ (values >> 30)
    mixed *= np.uint64(0xBF58476D1CE4E5B9)
    mixed ^= mixed >> 27
    mixed *= np.uint64(0x94D049BB133111EB)
    mixed ^= mixed >> 31
    return mixed


def generate_odd_multipliers(count: int, seed: int) -> np.ndarray:
    """Generate odd multipliers, each defining a different pseudorandom permutation of well-mixed hashes."""
    return mix64(
        np.arange(1, count + 1, dtype=np.uint64) * GOLDEN_GAMMA + np.uint64(seed)
    ) | np.uint64(1)


def find_sorted_indexes(sorted_values: np.ndarray, targets: np.ndarray) -> np.ndarray:
    """Return the index of each target in a sorted array, or -1 if it is not found."""
    if not len(sorted_values):
        return np.full(len(targets), -1)
    indices = np.minimum(
        np.searchsorted(sorted_values, targets), len(sorted_values) - 1
    )
    return np.where(sorted_values[indices] == targets, indices, -1)


def factorise(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted unique values and the inverse indices, without sorting the full input."""
    encoded = pa.array(values).dictionary_encode()
    uniques = encoded.dictionary.to_numpy()
    order = np.argsort(uniques)
    ranks = np.empty_like(order)
    ranks[order] = np.arange(len(order))
    return uniques[order], ranks[encoded.indices.to_numpy()]


def to_utf8_bytes(texts: pa.Array) -> Ragged:
    """Return the UTF-8 bytes of each text, treating nulls as empty strings."""
    texts = (texts.fill_null("") if texts.null_count else texts).cast(pa.large_binary())
    _, offsets, data = texts.buffers()
    bounds = np.frombuffer(offsets, np.int64)[
        texts.offset : texts.offset + len(texts) + 1
    ]
    return Ragged(
        np.frombuffer(data or b"", np.uint8)[bounds[0] : bounds[-1]], bounds - bounds[0]
    )


def iter_text_slices(
    texts: pa.Array, target_bytes: int = SLICE_BYTES
) -> Iterator[slice]:
    """Iterate over consecutive slices of about ``target_bytes`` bytes each, without splitting any text."""
    starts = np.flatnonzero(
        np.diff(to_utf8_bytes(texts).bounds[:-1] // target_bytes, prepend=-1)
    ).tolist()
    return map(slice, starts, [*starts[1:], len(texts)])


def build_byte_class_table(pattern: re.Pattern) -> bytes:
    """Build a ``bytes.translate`` table that maps bytes matching ``pattern`` to 1 and all others to 0."""
    return bytes(bool(pattern.fullmatch(bytes([code]))) for code in range(256))


def locate_words(
    data: bytes, bounds: np.ndarray, word_pattern: re.Pattern
) -> tuple[Ragged, np.ndarray]:
    """Return the start offsets in ``data`` of each text's words, and their lengths in bytes."""
    is_word_byte = np.frombuffer(
        data.translate(build_byte_class_table(word_pattern)), bool
    )
    continues_word = np.zeros(len(is_word_byte) + 1, bool)
    np.logical_and(is_word_byte[1:], is_word_byte[:-1], out=continues_word[1:-1])
    continues_word[bounds] = False
    starts = np.flatnonzero(is_word_byte > continues_word[:-1])
    lengths = np.flatnonzero(is_word_byte > continues_word[1:]) + 1 - starts
    return Ragged(starts, np.searchsorted(starts, bounds)), lengths


def hash_spans(data: bytes, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Hash the full contents of each byte span in 8-byte blocks."""
    blocks = np.ndarray(len(data) + 1, "<u8", data + bytes(8), strides=(1,))

    def hash_blocks(pos: np.ndarray, remaining: np.ndarray) -> np.ndarray:
        return mix64(
            mix64(blocks[pos] & _LOW_BYTE_MASKS[np.minimum(remaining, 8)])
            + remaining.view(np.uint64) * GOLDEN_GAMMA
        )

    hashes = hash_blocks(starts, lengths)
    long_spans = np.flatnonzero(lengths > 8)
    extra_blocks = (lengths[long_spans] - 1) // 8
    spans = np.repeat(long_spans, extra_blocks)
    offsets = 8 * concat_ranges(np.ones_like(extra_blocks), extra_blocks)
    np.add.at(
        hashes, spans, hash_blocks(starts[spans] + offsets, lengths[spans] - offsets)
    )
    return hashes


def hash_words(
    texts: pa.Array, word_pattern: re.Pattern = WHITESPACE_DELIMITED_WORD
) -> Ragged:
    """Tokenise each text after ASCII lowercasing and return its word hashes in order."""
    text_bytes = to_utf8_bytes(texts)
    data = text_bytes.values.tobytes().lower()
    starts, lengths = locate_words(data, text_bytes.bounds, word_pattern)
    return Ragged(hash_spans(data, starts.values, lengths), starts.bounds)


def extend_ngram_hashes(
    ngram_hashes: np.ndarray, word_hashes: np.ndarray
) -> np.ndarray:
    """Combine each n-gram hash with the next word's hash to get the (n+1)-gram hash."""
    return mix64(ngram_hashes * GOLDEN_GAMMA + word_hashes)


def hash_sliding_ngrams(word_hashes: np.ndarray, width: int) -> np.ndarray:
    """Hash every sliding window of ``width`` words, indexed by the position of its first word."""
    ngram_hashes = word_hashes
    for offset in range(1, width):
        ngram_hashes = extend_ngram_hashes(ngram_hashes[:-1], word_hashes[offset:])
    return ngram_hashes


def build_shingles(words: Ragged, width: int) -> Ragged:
    """Return each text's ``width``-word shingle hashes in order. Shorter texts yield one shingle, or none if empty."""
    ngrams = np.zeros_like(words.values)
    full_ngrams = hash_sliding_ngrams(words.values, width)
    ngrams[: len(full_ngrams)] = full_ngrams
    for size in range(1, width):
        starts = words.bounds[:-1][words.sizes == size]
        ngrams[starts] = hash_sliding_ngrams(
            words.values[concat_ranges(starts, np.full_like(starts, size))], size
        )[::size]
    counts = np.where(words.sizes >= width, words.sizes - width + 1, words.sizes > 0)
    return Ragged(ngrams[concat_ranges(words.bounds[:-1], counts)], bounds_of(counts))


def sum_by_key(keys: np.ndarray, amounts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted unique keys and the sum of ``amounts`` for each."""
    unique_keys, indices = factorise(keys)
    totals = np.zeros(len(unique_keys), np.int64)
    np.add.at(totals, indices, amounts.astype(np.int64, copy=False))
    return unique_keys, totals
