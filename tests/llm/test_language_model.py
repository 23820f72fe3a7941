"""Tests for Bloom filter n-gram counts and language model scoring."""

import math
from collections import Counter

import numpy as np
import pytest

from candlemill.llm.bloom_counts import Codebook, build_bloom_filter, probe_levels
from candlemill.llm.language_model import (
    ModelSettings,
    score_documents,
    train_language_model,
)
from candlemill.llm.words import mix64
from tests.llm.brute_force import compute_laplace_scores, tokens_of
from tests.llm.corpus import documents, make_edge_case_rows, generate_text

TRAINING_ROWS = [
    *((doc_id, generate_text(doc_id, 200)) for doc_id in range(40)),
    *make_edge_case_rows(),
]


def sort_by_id(rows) -> list[tuple]:
    return sorted(map(tuple, rows), key=lambda row: (str(row[0]), row[1:]))


def interpolated_score(
    training_texts: list[str], text: str, settings: ModelSettings
) -> float:
    """Compute the reference score from exact n-gram counts, quantised as in the Bloom filter."""
    ngram_counts = Counter()
    for tokens in (
        [None, *tokens_of(training_text)] for training_text in training_texts
    ):
        for end in range(2, len(tokens) + 1):
            ngram_counts.update(
                tuple(tokens[end - width : end])
                for width in range(1, min(settings.order, end) + 1)
            )
    unigram_counts = [count for ngram, count in ngram_counts.items() if len(ngram) == 1]
    codebook = Codebook.logarithmic(settings.quantisation_base)

    def get_count(ngram: list) -> float:
        return float(codebook.counts(codebook.levels(ngram_counts[tuple(ngram)])))

    tokens, score = [None, *tokens_of(text)], 0.0
    for end in range(2, len(tokens) + 1):
        probability = (get_count(tokens[end - 1 : end]) + 1) / (
            sum(unigram_counts) + len(unigram_counts) + 1
        )
        for ngram in (
            tokens[end - width : end]
            for width in range(2, min(settings.order, end) + 1)
        ):
            weight = (
                settings.trust
                * get_count(ngram[:-1])
                / (get_count(ngram[:-1]) + settings.half_trust_count)
            )
            probability = (
                weight * get_count(ngram) / max(get_count(ngram[:-1]), 1)
                + (1 - weight) * probability
            )
        score += math.log10(probability)
    return score


def test_bloom_filter_never_undercounts_and_rarely_overcounts():
    keys = mix64(np.arange(1, 40_001, dtype=np.uint64))
    codebook = Codebook.logarithmic(2)
    counts = np.concatenate(
        [np.random.default_rng(0).zipf(1.8, 20_000), np.zeros(20_000, np.int64)]
    )
    levels = codebook.levels(counts)
    bloom_filter = build_bloom_filter(keys, levels, bits_per_entry=10)
    probed = probe_levels(
        bloom_filter,
        keys,
        np.zeros_like(counts),
        np.full_like(counts, len(bloom_filter)),
        40,
    )
    assert (probed >= levels).all() and (probed > levels).mean() < 0.03
    assert (np.abs(codebook.counts(levels) - counts) <= counts / 2).all()


def test_edge_case_base_scores_are_exact_with_and_without_broadcast(spark):
    model = train_language_model(
        documents(spark, TRAINING_ROWS, clashing=True),
        ModelSettings(shard_text_bytes=20_000),
    )
    rows = [(100, generate_text(100, 300)), *make_edge_case_rows()]
    docs = documents(spark, rows, clashing=True)
    scored = sort_by_id(score_documents(docs, model).collect())

    laplace_scores = compute_laplace_scores(
        [text for _, text in TRAINING_ROWS], [text for _, text in rows]
    )
    expected = sort_by_id(
        (doc_id, *scores) for (doc_id, _), scores in zip(rows, laplace_scores)
    )
    assert model.totals.shard_count > 10
    assert [row[:4] for row in scored] == [pytest.approx(row) for row in expected]
    assert all(-math.inf < row[4] < 0 for row in scored)
    assert (
        sort_by_id(score_documents(docs, model, broadcast_bytes=0).collect()) == scored
    )


@pytest.mark.parametrize("order", [1, 2, 3])
def test_scores_match_smoothing_formula(spark, order):
    settings = ModelSettings(order=order, bits_per_entry=2000)
    train_rows = TRAINING_ROWS[:20]
    rows = [(0, train_rows[0][1]), (1, generate_text(500, 100)), (2, "")]
    scored_df = score_documents(
        documents(spark, rows),
        train_language_model(documents(spark, train_rows), settings),
    )
    expected = [
        interpolated_score([text for _, text in train_rows], text, settings)
        for _, text in rows
    ]
    assert [
        row.score for row in scored_df.orderBy("doc_id").collect()
    ] == pytest.approx(expected, rel=1e-6)


@pytest.mark.parametrize("broadcast_bytes", [0, 1000])
def test_handles_empty_tables(spark, broadcast_bytes):
    model = train_language_model(documents(spark, []))
    assert score_documents(
        documents(spark, [(1, "a b")]), model, broadcast_bytes
    ).collect() == [(1, 3, 0, 0.0, 0.0)]
    assert score_documents(documents(spark, []), model, broadcast_bytes).collect() == []
