"""Detect benchmark contamination in documents with a prefix-filtered set join.

Each window of a benchmark item is a set of shingles with their positions. A document span that contains enough of them
must contain one of the window's rarest shingles, called its prefix; for full containment, that is the single rarest.
Frequencies are counted over all documents, so prefixes rarely match by chance. When one matches, its offset in the
window determines the only candidate span. That span must lie within the document, and is verified word by word.

Windows are broadcast in blocks of bounded size, so document texts are never shuffled.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_join,
    coalesce,
    collect_set,
    explode,
    flatten,
    greatest,
    inline,
    lit,
    octet_length,
    pmod,
    regexp_extract_all,
    sequence,
    sort_array,
    struct,
    transform,
    translate,
    when,
    xxhash64,
)

from candlemill.llm.expressions import ascending_sequence, let
from candlemill.llm.frames import (
    DOCUMENT_KEY,
    select_keyed_texts,
    lent,
    filter_documents_by_keys,
    stored,
)
from candlemill.llm.words import (
    ALPHANUMERIC_WORD,
    Ragged,
    find_sorted_indexes,
    concat_ranges,
    build_shingles,
    iter_text_slices,
    hash_sliding_ngrams,
    hash_words,
)
from candlemill.operators.lookups import look_up

BLOCK_BYTES = 16 << 20

_SHINGLE_WORDS = 3
_PREFILTER_BITS = 22
_HITS_TYPE = pa.list_(
    pa.struct([("start", pa.int64()), ("end", pa.int64()), ("window_id", pa.int64())])
)


@dataclass(frozen=True)
class OverlapConfig:
    """Overlap settings. A window is ``window_words`` consecutive words of an item, or all words of a shorter item.

    It matches where a document has at least ``percent`` of its three-word shingles in position; 100 is an exact match.
    """

    window_words: int = 10
    percent: int = 100

    def needed(self, shingle_count: np.ndarray | int) -> np.ndarray | int:
        return -(-shingle_count * self.percent // 100)


class _ShingleSet(NamedTuple):
    """Sorted shingle hashes, with a prefilter on their top bits (``sieve``) that avoids nearly all binary searches."""

    hashes: np.ndarray
    sieve: np.ndarray
    widths: list[int]

    @classmethod
    def of(cls, hashes: np.ndarray, widths: list[int]) -> "_ShingleSet":
        prefilter = np.zeros(1 << _PREFILTER_BITS, bool)
        prefilter[hashes >> 64 - _PREFILTER_BITS] = True
        return cls(np.unique(hashes), prefilter, widths)

    def occurrences(
        self, words: Ragged
    ) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """For each width, yield the matching shingles' text indices, word positions and indices in this set."""
        for width in self.widths:
            ngrams = hash_sliding_ngrams(words.values, width)
            starts = np.flatnonzero(
                self.sieve[(ngrams >> 64 - _PREFILTER_BITS).view(np.int64)]
            )
            hash_indices = find_sorted_indexes(self.hashes, ngrams[starts])
            text_indices = np.searchsorted(words.bounds, starts, side="right") - 1
            is_match = (hash_indices >= 0) & (
                starts + width <= words.bounds[text_indices + 1]
            )
            yield text_indices[is_match], (starts - words.bounds[text_indices])[
                is_match
            ], hash_indices[is_match]


class _PrefixIndex(NamedTuple):
    """Inverted index. Postings ``bounds[i]:bounds[i + 1]`` hold the windows and offsets of prefix shingle ``i``."""

    prefixes: _ShingleSet
    bounds: np.ndarray
    windows: np.ndarray
    offsets: np.ndarray
    window_sizes: np.ndarray
    window_texts: list[bytes]
    window_ids: list[int]


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    config: OverlapConfig = OverlapConfig(),
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Return ``doc_id``, ``text_hash``, ``n_words``, ``spans``, ``n_hit`` and ``item_ids`` for each row of ``docs``.

    The full text is tokenised into runs of letters, digits and non-ASCII characters, with A-Z lowercased. ``spans`` are
    the window matches as end-exclusive word offsets, and ``n_hit`` counts the words they cover. ``item_ids`` are the
    sorted distinct ids of the matched items; an item with a null id contributes spans but isn't listed.

    Null and empty texts in either table have no words, and an empty benchmark matches nothing. Duplicate documents get
    the same result, duplicate items count once, and other columns are ignored.
    """
    windows = stored(
        _build_benchmark_windows(benchmark, config.window_words), "benchmark-windows"
    )
    distinct_windows = windows.select("window_id", "window").distinct()
    block_count = math.ceil(
        (distinct_windows.agg(F.sum(octet_length("window"))).first()[0] or 1)
        / block_bytes
    )
    blocks = (
        distinct_windows.where(pmod("window_id", block_count) == block)
        for block in range(block_count)
    )
    block_matches = [
        _find_window_matches(select_keyed_texts(docs), block.toArrow(), config)
        for block in blocks
    ]

    key = struct(*DOCUMENT_KEY).alias("key")
    hits = look_up(
        reduce(DataFrame.union, block_matches).select(key, inline("hits")),
        windows,
        ["window_id"],
    )
    doc_hits = hits.groupBy("key").agg(
        sort_array(collect_set(struct("start", "end"))).alias("spans"),
        sort_array(collect_set("item_id")).alias("item_ids"),
    )
    spans, item_ids = (
        coalesce(name, array()).alias(name) for name in ("spans", "item_ids")
    )
    report = (
        block_matches[0]
        .select(key, "n_words")
        .join(doc_hits, "key", "left")
        .select("key.*", "n_words", spans, item_ids)
    )
    hit_words = array_distinct(
        flatten(transform("spans", lambda s: sequence(s["start"], s["end"] - 1)))
    )
    return report.withColumn("n_hit", F.size(hit_words).cast("long"))


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, config: OverlapConfig = OverlapConfig()
) -> DataFrame:
    """Drop the documents that match a benchmark window, preserving all other rows and all columns."""
    contaminated = (
        find_contamination(docs, benchmark, config)
        .where(F.size("spans") > 0)
        .select(*DOCUMENT_KEY)
    )
    return filter_documents_by_keys(
        docs, stored(contaminated.distinct(), "contaminated"), listed=False
    )


def _build_benchmark_windows(benchmark: DataFrame, size: int) -> DataFrame:
    letters = "abcdefghijklmnopqrstuvwxyz"
    lowercased = translate("text", letters.upper(), letters)

    def build_sliding_windows(words: Column) -> Column:
        count = when(F.size(words) > 0, greatest(F.size(words) - size + 1, lit(1)))
        return transform(
            ascending_sequence(lit(1), count),
            lambda start: array_join(F.slice(words, start, size), " "),
        )

    texts = let(
        regexp_extract_all(lowercased, lit(ALPHANUMERIC_WORD.pattern.decode()), 0),
        build_sliding_windows,
    )
    windows = benchmark.select("item_id", explode(texts).alias("window")).distinct()
    return windows.withColumn("window_id", xxhash64("window"))


def _find_window_matches(
    texts: DataFrame, windows: pa.Table, config: OverlapConfig
) -> DataFrame:
    """Match one block of windows in two passes over the texts: count shingle frequencies, then join on the prefixes."""
    words = hash_words(windows["window"].combine_chunks(), ALPHANUMERIC_WORD)
    shingles = build_shingles(words, _SHINGLE_WORDS)
    widths = np.unique(np.minimum(words.sizes, _SHINGLE_WORDS)).tolist()
    shingle_set = _ShingleSet.of(shingles.values, widths)
    frequencies = _count_shingle_frequencies(texts, shingle_set)[
        find_sorted_indexes(shingle_set.hashes, shingles.values)
    ]

    window_indices = shingles.owners()
    offsets = shingles.places()
    rarest_first = np.lexsort((shingles.values, frequencies, window_indices))
    selected = rarest_first[
        offsets <= (shingles.sizes - config.needed(shingles.sizes))[window_indices]
    ]
    selected = selected[np.argsort(shingles.values[selected], kind="stable")]
    prefixes = _ShingleSet.of(shingles.values[selected], widths)
    bounds = np.append(
        np.searchsorted(shingles.values[selected], prefixes.hashes), len(selected)
    )
    window_texts = windows["window"].cast(pa.binary()).to_pylist()
    ids = windows["window_id"].to_pylist()
    index = _PrefixIndex(
        prefixes,
        bounds,
        window_indices[selected],
        offsets[selected],
        words.sizes,
        window_texts,
        ids,
    )

    with lent(texts.sparkSession, index) as broadcast_index:
        hits = texts.mapInArrow(
            lambda batches: _join_prefixes(batches, broadcast_index.value, config),
            "doc_id long, text_hash long, n_words long, hits array<struct<start: long, end: long, window_id: long>>",
        )
        return stored(hits, "benchmark-hits")


def _count_shingle_frequencies(
    texts: DataFrame, shingle_set: _ShingleSet
) -> np.ndarray:
    """Count the occurrences of each shingle in ``shingle_set`` across all texts."""

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(len(broadcast_shingles.value.hashes), np.int64)
        for column in (
            batch["text"][text_slice]
            for batch in batches
            for text_slice in iter_text_slices(batch["text"])
        ):
            for _, _, indices in broadcast_shingles.value.occurrences(
                hash_words(column, ALPHANUMERIC_WORD)
            ):
                np.add.at(counts, indices, 1)
        yield pa.record_batch(
            {"shingle": np.flatnonzero(counts), "count": counts[counts > 0]}
        )

    with lent(texts.sparkSession, shingle_set) as broadcast_shingles:
        partial_counts = texts.select("text").mapInArrow(
            count_partition, "shingle long, count long"
        )
        totals = (
            partial_counts.groupBy("shingle")
            .agg(F.sum("count").alias("count"))
            .toArrow()
        )
    frequencies = np.zeros(len(shingle_set.hashes), np.int64)
    frequencies[totals["shingle"].to_numpy()] = totals["count"].to_numpy()
    return frequencies


def _join_prefixes(
    batches: Iterator[pa.RecordBatch], index: _PrefixIndex, config: OverlapConfig
) -> Iterator[pa.RecordBatch]:
    for rows in (
        batch[text_slice]
        for batch in batches
        for text_slice in iter_text_slices(batch["text"])
    ):
        words = hash_words(rows["text"], ALPHANUMERIC_WORD)
        hits = [[] for _ in range(len(rows))]
        word_cache = {}
        for text_idx, start, window_idx in sorted(
            set(_generate_candidates(words, index))
        ):
            if text_idx not in word_cache:
                word_cache = {
                    text_idx: ALPHANUMERIC_WORD.findall(
                        rows["text"][text_idx].as_buffer().to_pybytes().lower()
                    )
                }
            window_words = index.window_texts[window_idx].split(b" ")
            if _matches_window(
                word_cache[text_idx][start : start + len(window_words)],
                window_words,
                config,
            ):
                hits[text_idx].append(
                    (start, start + len(window_words), index.window_ids[window_idx])
                )
        key_columns = {name: rows[name] for name in DOCUMENT_KEY}
        yield pa.record_batch(
            {**key_columns, "n_words": words.sizes, "hits": pa.array(hits, _HITS_TYPE)}
        )


def _generate_candidates(
    words: Ragged, index: _PrefixIndex
) -> Iterator[tuple[int, int, int]]:
    """Yield the text index, start and window index for each prefix match whose window fits within the text."""
    for text_indices, positions, prefix_indices in index.prefixes.occurrences(words):
        fan_out = index.bounds[prefix_indices + 1] - index.bounds[prefix_indices]
        postings = concat_ranges(index.bounds[prefix_indices], fan_out)
        text_indices = np.repeat(text_indices, fan_out)
        window_indices = index.windows[postings]
        starts = np.repeat(positions, fan_out) - index.offsets[postings]
        in_bounds = (starts >= 0) & (
            starts + index.window_sizes[window_indices] <= words.sizes[text_indices]
        )
        yield from zip(
            text_indices[in_bounds].tolist(),
            starts[in_bounds].tolist(),
            window_indices[in_bounds].tolist(),
        )


def _matches_window(
    candidate: list[bytes], window: list[bytes], config: OverlapConfig
) -> bool:
    if candidate == window:
        return True
    shingle_slices = [
        slice(start, start + _SHINGLE_WORDS)
        for start in range(max(len(window) - _SHINGLE_WORDS + 1, 1))
    ]
    return sum(candidate[s] == window[s] for s in shingle_slices) >= config.needed(
        len(shingle_slices)
    )
