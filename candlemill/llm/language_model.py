"""Score texts with an n-gram model whose counts are stored in a log-frequency Bloom filter.

Each text is tokenised into words, with A-Z lowercased, followed by one boundary token. The boundary token is also the
context of the first word. Every n-gram of every training text is counted. Counts are pre-aggregated per block of text
before the shuffle and range-partitioned into shards by n-gram hash, so frequent words do not cause skew.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_first,
    monotonically_increasing_id,
    octet_length,
    pmod,
    xxhash64,
)

from candlemill.llm.bloom_counts import (
    Codebook,
    build_bloom_filter,
    probe_levels,
    get_shard_ids,
)
from candlemill.llm.frames import select_keyed_texts, stored
from candlemill.llm.words import (
    Ragged,
    sum_by_key,
    bounds_of,
    extend_ngram_hashes,
    factorise,
    find_sorted_indexes,
    iter_text_slices,
    hash_words,
)

MAX_BROADCAST_BYTES = 192 << 20

_BOUNDARY_TOKEN = np.uint64(1)
_COUNTING_BATCH_BYTES = 16 << 20
_SCORING_BATCH_BYTES = 2 << 20
_SCORES_SCHEMA = "n_tokens long, n_known long, base_score double, score double"


@dataclass(frozen=True)
class ModelSettings:
    """Settings for count storage and smoothing.

    ``P(word | context)`` interpolates the n-gram's relative frequency with the next lower-order probability.
    The frequency has weight ``trust * c / (c + half_trust_count)``, where ``c`` is the count of the context.
    ``bits_per_entry`` sets the Bloom filter's false positive rate, about 2 percent at 10 bits. One shard is created
    per ``shard_text_bytes`` of training text.
    """

    order: int = 2
    quantisation_base: float = 2.0
    bits_per_entry: int = 10
    trust: float = 0.3
    half_trust_count: float = 10.0
    shard_text_bytes: int = 8 << 20


@dataclass(frozen=True)
class ModelMetadata:
    """Model settings and totals that tasks need in addition to the n-gram counts."""

    settings: ModelSettings
    shard_count: int
    tokens: int
    distinct_tokens: int


@dataclass(frozen=True)
class LanguageModel:
    """A trained model, backed by a materialised table of each shard's Bloom filter and exact unigram counts."""

    shards: DataFrame
    totals: ModelMetadata
    cell_count: int

    @property
    def size_bytes(self) -> int:
        return 8 * self.cell_count + 16 * (
            self.totals.distinct_tokens + self.totals.shard_count
        )


class _ShardCounts(NamedTuple):
    """In-memory counts for consecutive shards, starting at ``first_shard``."""

    first_shard: int
    cells: np.ndarray
    cell_bounds: np.ndarray
    words: np.ndarray
    word_counts: np.ndarray

    def look_up(
        self, keys: np.ndarray, metadata: ModelMetadata
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each key's estimated count from the Bloom filter, and its exact count if it is a unigram."""
        codebook = Codebook.logarithmic(metadata.settings.quantisation_base)
        shard_indices = get_shard_ids(keys, metadata.shard_count) - self.first_shard
        starts = self.cell_bounds[shard_indices]
        ends = self.cell_bounds[shard_indices + 1]
        levels = probe_levels(
            self.cells, keys, starts, ends, int(codebook.levels(metadata.tokens))
        )
        indices = find_sorted_indexes(self.words, keys)
        exact_counts = np.zeros(len(keys), np.int64)
        exact_counts[indices >= 0] = self.word_counts[indices[indices >= 0]]
        return codebook.counts(levels), exact_counts


def train_language_model(
    docs: DataFrame, settings: ModelSettings = ModelSettings()
) -> LanguageModel:
    """Train a model by counting the n-grams in the ``text`` column.

    Null text is treated as empty, duplicate rows are each counted, and empty input gives a model with no counts.
    """
    texts = docs.select("text")
    shard_count = (
        texts.agg(F.sum(octet_length("text"))).first()[0] or 0
    ) // settings.shard_text_bytes + 1
    counts = texts.mapInArrow(
        lambda batches: _count_block_ngrams(batches, settings.order, shard_count),
        "shard long, width long, keys binary, counts binary",
    )
    shards = counts.groupBy("shard").applyInArrow(
        lambda blocks: _build_shard(blocks, settings),
        "shard long, n_tokens long, n_words long, n_cells long, cells binary, words binary, word_counts binary",
    )
    shards = stored(shards, "language-model")
    totals = shards.agg(F.sum("n_tokens"), F.sum("n_words"), F.sum("n_cells")).first()
    token_count, vocab_size, cell_count = (total or 0 for total in totals)
    return LanguageModel(
        shards,
        ModelMetadata(settings, shard_count, token_count, vocab_size),
        cell_count,
    )


def score_documents(
    docs: DataFrame, model: LanguageModel, broadcast_bytes: int = MAX_BROADCAST_BYTES
) -> DataFrame:
    """Score each row of ``docs``, including duplicates, and return its ``doc_id`` with these columns:

    - ``n_tokens`` and ``n_known``: the number of tokens, and how many of them occur in the training texts;
    - ``base_score``: the log10 probability under exact unigram counts with add-one smoothing;
    - ``score``: the log10 probability under the model, using only Bloom filter lookups.

    A null or empty text consists of just the boundary token. Texts are never truncated, and other columns are ignored.
    A model of up to ``broadcast_bytes`` is broadcast. For a larger model, lookup requests are shuffled to the shards
    instead, which gives identical results.
    """
    texts = select_keyed_texts(docs).select("doc_id", "text")
    if model.size_bytes > broadcast_bytes:
        return _score_with_sharded_lookup(texts, model)
    metadata = model.totals
    broadcast = docs.sparkSession.sparkContext.broadcast(tuple(_load(model)))

    def score_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from _score_rows(
                batch,
                metadata,
                lambda keys: _ShardCounts(*broadcast.value).look_up(keys, metadata),
            )

    return texts.mapInArrow(score_batches, f"doc_id long, {_SCORES_SCHEMA}")


def _hash_ngrams(texts: pa.Array, order: int) -> tuple[Ragged, np.ndarray]:
    """Return the word hashes padded with boundary tokens, and a matrix of n-gram hashes.

    Row ``k`` of the matrix holds the hash of the ``k + 1`` tokens ending at each position.
    """
    words = hash_words(texts)
    tokens = np.full(len(words.values) + 2 * len(texts), _BOUNDARY_TOKEN)
    tokens[np.arange(len(words.values)) + 2 * words.owners() + 1] = words.values
    ngrams = [tokens]
    for _ in range(1, order):
        ngrams.append(extend_ngram_hashes(np.roll(ngrams[-1], 1), tokens))
    return Ragged(tokens, bounds_of(words.sizes + 2)), np.stack(ngrams)


def _split_by_shard(
    keys: np.ndarray, shard_count: int
) -> tuple[list[int], list[slice]]:
    """Return the shard IDs for the sorted ``keys``, and the slice of keys that belongs to each shard."""
    shard_ids, starts = np.unique(get_shard_ids(keys, shard_count), return_index=True)
    return shard_ids.tolist(), list(map(slice, starts, [*starts[1:], len(keys)]))


def _count_block_ngrams(
    batches: Iterator[pa.RecordBatch], order: int, shard_count: int
) -> Iterator[pa.RecordBatch]:
    for block in (
        batch["text"][part]
        for batch in batches
        for part in iter_text_slices(batch["text"], _COUNTING_BATCH_BYTES)
    ):
        ngrams_by_width = {width: [] for width in range(1, order + 1)}
        for part in iter_text_slices(block):
            tokens, ngrams = _hash_ngrams(block[part], order)
            positions = tokens.places()
            for width in ngrams_by_width:
                ngrams_by_width[width].append(
                    ngrams[width - 1, positions >= max(width - 1, 1)]
                )
        for width in range(1, order + 1):
            keys, counts = np.unique(
                np.concatenate(ngrams_by_width.pop(width)), return_counts=True
            )
            shard_ids, shard_slices = _split_by_shard(keys, shard_count)
            if shard_ids:
                yield pa.record_batch(
                    {
                        "shard": shard_ids,
                        "width": [width] * len(shard_ids),
                        "keys": [keys[part].tobytes() for part in shard_slices],
                        "counts": [
                            counts[part].astype(np.uint32).tobytes()
                            for part in shard_slices
                        ],
                    }
                )


def _concat_blobs(blobs: pa.ChunkedArray, dtype: type) -> np.ndarray:
    return np.frombuffer(b"".join(blobs.to_pylist()), dtype)


def _build_shard(blocks: pa.Table, settings: ModelSettings) -> pa.Table:
    def merge_counts(rows: pa.Table) -> tuple[np.ndarray, np.ndarray]:
        return sum_by_key(
            _concat_blobs(rows["keys"], np.uint64),
            _concat_blobs(rows["counts"], np.uint32),
        )

    keys, counts = merge_counts(blocks)
    cells = build_bloom_filter(
        keys,
        Codebook.logarithmic(settings.quantisation_base).levels(counts),
        settings.bits_per_entry,
    )
    words, word_counts = merge_counts(blocks.filter(blocks["width"].to_numpy() == 1))
    sizes = {
        "n_tokens": int(word_counts.sum()),
        "n_words": len(words),
        "n_cells": len(cells),
    }
    blobs = {
        "cells": cells.tobytes(),
        "words": words.tobytes(),
        "word_counts": word_counts.tobytes(),
    }
    return pa.Table.from_pylist(
        [{"shard": blocks["shard"][0].as_py(), **sizes, **blobs}]
    )


def _deserialize_shard(shard: dict) -> _ShardCounts:
    cells = np.frombuffer(shard["cells"], np.uint64)
    words = np.frombuffer(shard["words"], np.uint64)
    word_counts = np.frombuffer(shard["word_counts"], np.int64)
    return _ShardCounts(
        shard["shard"], cells, np.array([0, len(cells)]), words, word_counts
    )


def _load(model: LanguageModel) -> _ShardCounts:
    """Load all shards into preallocated contiguous arrays on the driver, one partition at a time."""
    sizes = np.zeros((2, model.totals.shard_count), np.int64)
    for shard, *lengths in model.shards.select("shard", "n_cells", "n_words").collect():
        sizes[:, shard] = lengths
    cell_bounds, word_bounds = map(bounds_of, sizes)
    cells = np.zeros(cell_bounds[-1], np.uint64)
    words = np.zeros(word_bounds[-1], np.uint64)
    word_counts = np.zeros(len(words), np.min_scalar_type(model.totals.tokens))
    for shard in map(_deserialize_shard, model.shards.toLocalIterator()):
        cell_slice, word_slice = (
            slice(*bounds[shard.first_shard :][:2])
            for bounds in (cell_bounds, word_bounds)
        )
        cells[cell_slice], words[word_slice], word_counts[word_slice] = (
            shard.cells,
            shard.words,
            shard.word_counts,
        )
    return _ShardCounts(0, cells, cell_bounds, words, word_counts)


def _build_lookup_keys(
    texts: pa.Array, order: int
) -> tuple[Ragged, np.ndarray, np.ndarray]:
    """Return the tokens, the sorted lookup keys, and the key index of each n-gram ending at each token."""
    tokens, ngrams = _hash_ngrams(texts, order)
    within_text = tokens.places() >= np.arange(order)[:, None]
    keys, indices = factorise(np.where(within_text, ngrams, _BOUNDARY_TOKEN).ravel())
    return tokens, keys, indices.reshape(ngrams.shape)


def _score_rows(
    batch: pa.RecordBatch, metadata: ModelMetadata, look_up_counts: Callable
) -> Iterator[pa.RecordBatch]:
    """Yield the input rows with the ``text`` column replaced by the score columns."""
    settings = metadata.settings
    smoothed_total = metadata.tokens + metadata.distinct_tokens + 1
    for part in iter_text_slices(batch["text"], _SCORING_BATCH_BYTES):
        tokens, keys, indices = _build_lookup_keys(batch["text"][part], settings.order)
        estimates, exact_counts = look_up_counts(keys)
        positions = tokens.places()
        exact_counts = exact_counts[indices[0]]
        counts = estimates[indices[0]]
        probabilities = np.minimum(counts + 1, smoothed_total) / smoothed_total
        for width in range(2, settings.order + 1):
            context_counts = np.roll(counts, 1) * (positions >= width - 1)
            # An n-gram cannot be more frequent than its subsequences; this cap removes many Bloom filter false positives.
            counts = np.minimum(
                estimates[indices[width - 1]], np.minimum(counts, context_counts)
            )
            count_weight = settings.trust / (context_counts + settings.half_trust_count)
            probabilities = (
                count_weight * counts
                + (1 - count_weight * context_counts) * probabilities
            )
        score_mask = positions > 0
        passthrough_columns = {
            name: batch[name][part] for name in batch.schema.names if name != "text"
        }
        yield pa.record_batch(
            {
                **passthrough_columns,
                "n_tokens": tokens.sizes - 1,
                "n_known": tokens.sums((exact_counts > 0) & score_mask, np.int64),
                "base_score": tokens.sums(
                    np.log10((exact_counts + 1) / smoothed_total) * score_mask
                ),
                "score": tokens.sums(np.log10(probabilities) * score_mask),
            }
        )


def _score_with_sharded_lookup(texts: DataFrame, model: LanguageModel) -> DataFrame:
    """Send each text block's distinct n-grams to their shards, then score the block with the returned counts."""
    metadata = model.totals
    block_count = (
        texts.agg(F.sum(octet_length("text"))).first()[0] or 0
    ) // metadata.settings.shard_text_bytes + 1
    # Materialise the block assignment so a task retry can't move rows to a different block between lookup and scoring.
    row_hash = xxhash64(monotonically_increasing_id())
    blocks = stored(
        texts.withColumn("block", pmod(row_hash, block_count)), "text-blocks"
    )

    def build_requests(block: pa.Table) -> pa.Table:
        column = block["text"].combine_chunks()
        keys = np.unique(
            np.concatenate(
                [
                    _build_lookup_keys(column[part], metadata.settings.order)[1]
                    for part in iter_text_slices(column)
                ]
            )
        )
        shard_ids, shard_slices = _split_by_shard(keys, metadata.shard_count)
        block_ids = pa.repeat(block["block"][0], len(shard_ids))
        return pa.table(
            {
                "shard": shard_ids,
                "block": block_ids,
                "keys": [keys[part].tobytes() for part in shard_slices],
            }
        )

    def process_requests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shard = None
        for batch in batches:
            responses = []
            for row in batch.to_pylist():
                if row["block"] is None:
                    shard = _deserialize_shard(row)
                elif shard is not None and shard.first_shard == row["shard"]:
                    estimates, exact_counts = shard.look_up(
                        np.frombuffer(row["keys"], np.uint64), metadata
                    )
                    request = {name: row[name] for name in ("shard", "block", "keys")}
                    responses.append(
                        {
                            **request,
                            "estimates": estimates.tobytes(),
                            "exact": exact_counts.tobytes(),
                        }
                    )
            if responses:
                yield pa.RecordBatch.from_pylist(responses)

    def score_block(block: pa.Table, responses: pa.Table) -> pa.Table:
        responses = responses.sort_by("shard")
        keys = _concat_blobs(responses["keys"], np.uint64)
        # An empty shard returns no response. Its keys are not found, so they resolve to the appended zero sentinel.
        estimates = np.append(_concat_blobs(responses["estimates"], np.float64), 0)
        exact_counts = np.append(_concat_blobs(responses["exact"], np.int64), 0)

        def look_up_counts(query_keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
            indices = find_sorted_indexes(keys, query_keys)
            return estimates[indices], exact_counts[indices]

        batches = block.select(["doc_id", "text"]).to_batches()
        return pa.Table.from_batches(
            scores
            for batch in batches
            for scores in _score_rows(batch, metadata, look_up_counts)
        )

    requests = blocks.groupBy("block").applyInArrow(
        build_requests, "shard long, block long, keys binary"
    )
    shards_and_requests = model.shards.unionByName(
        requests, allowMissingColumns=True
    ).repartition("shard")
    responses = shards_and_requests.sortWithinPartitions(
        "shard", asc_nulls_first("block")
    ).mapInArrow(
        process_requests,
        "shard long, block long, keys binary, estimates binary, exact binary",
    )
    return (
        blocks.groupBy("block")
        .cogroup(responses.groupBy("block"))
        .applyInArrow(score_block, f"doc_id long, {_SCORES_SCHEMA}")
    )
