"""Tests for near-duplicate grouping against a brute-force all-pairs comparison."""

import numpy as np
import pytest

from candlemill.llm.crowds import DENSE_CLUSTER_SIZE
from candlemill.llm.frames import select_keyed_texts, filter_documents_by_keys
from candlemill.llm.linking import find_spanning_edges
from candlemill.llm.near_duplicates import (
    SimilarityConfig,
    drop_near_duplicates,
    find_near_duplicate_groups,
)
from tests.llm import brute_force
from tests.llm.corpus import (
    documents,
    mutate_text,
    sort_rows,
    make_edge_case_rows,
    generate_text,
)


def make_edge_case_corpus() -> list[tuple]:
    """Build rows with a near-threshold cluster, a long transitive chain, exact duplicates and partial overlaps."""
    cluster = [
        mutate_text(generate_text(1, 200), seed, 1 + seed % 6) for seed in range(120)
    ]
    chain = [generate_text(2, 200)]
    for seed in range(25):
        chain.append(mutate_text(chain[-1], seed, 3))
    overlapping = [
        f"{generate_text(3, 100)} {generate_text(seed, 5 + seed % 30)}"
        for seed in range(200, 260)
    ]
    texts = [
        *cluster,
        *chain[::2],
        *chain[1::2],
        *[generate_text(4, 50)] * 40,
        *overlapping,
    ]
    return [
        *((7 * index % 1009, text) for index, text in enumerate(texts)),
        *make_edge_case_rows(),
        (None, generate_text(4, 50)),
    ]


def make_templated_documents(count: int, min_words: int, max_words: int) -> list[tuple]:
    """Build rows from one template with varying suffixes. Every fifth text is a near duplicate of the previous one."""
    texts = []
    for seed in range(count):
        suffix = generate_text(
            1000 + seed, min_words + 7 * seed % (max_words - min_words)
        )
        texts.append(
            f"{texts[-1]} again"
            if seed % 5 == 4
            else f"{generate_text(5, 200)} {suffix}"
        )
    return list(enumerate(texts, start=2000))


def make_nested_near_duplicates(count: int, added_words: int) -> list[tuple]:
    """Build near duplicates of one text, plus extended variants that are each the only match of an even longer text."""
    texts = [f"{generate_text(6, 1004)} ending{seed}" for seed in range(count)]
    for seed in range(3000, 3010):
        extended_text = f"{generate_text(6, 1004)} {generate_text(seed, 70)}"
        texts += [
            extended_text,
            f"{extended_text} {generate_text(seed + 100, added_words)}",
        ]
    return list(enumerate(texts))


@pytest.mark.parametrize(
    ("similarity", "block_bytes", "crowd_size"),
    [
        (SimilarityConfig(), 1 << 20, 256),
        (SimilarityConfig(), 15_000, 40),
        (SimilarityConfig(3, 85), 15_000, 3),
    ],
)
def test_groups_match_brute_force(spark, similarity, block_bytes, crowd_size):
    rows = [*make_edge_case_corpus(), *make_templated_documents(100, 16, 70)]
    groups_df = find_near_duplicate_groups(
        documents(spark, rows, clashing=True), similarity, block_bytes, crowd_size
    )
    expected = brute_force.near_duplicate_groups(
        rows, similarity.shingle_words, similarity.percent
    )
    assert sort_rows(
        groups_df.select("doc_id", "n_shingles", "component_id").collect()
    ) == sort_rows(expected)


@pytest.mark.parametrize(
    ("similarity", "added_words"),
    [(SimilarityConfig(3, 85), 130), (SimilarityConfig(), 220)],
)
def test_nested_near_duplicates_in_dense_cluster_match_brute_force(
    spark, similarity, added_words
):
    rows = make_nested_near_duplicates(DENSE_CLUSTER_SIZE + 144, added_words)
    groups_df = find_near_duplicate_groups(documents(spark, rows), similarity)
    expected = brute_force.near_duplicate_groups(
        rows, similarity.shingle_words, similarity.percent
    )
    assert {component_id for _, _, component_id in expected} == {0}
    assert sort_rows(
        groups_df.select("doc_id", "n_shingles", "component_id").collect()
    ) == sort_rows(expected)


def test_keeps_one_row_per_group_with_inclusive_threshold(spark):
    words = [f"w{index}" for index in range(104)]
    full_text, at_threshold, below_threshold = (
        " ".join(words[:count]) for count in (104, 84, 67)
    )
    rows = [
        (3, full_text),
        (2, at_threshold),
        (2, at_threshold),
        (1, below_threshold),
        (4, None),
        (5, None),
        (6, ""),
    ]
    docs = documents(spark, rows, clashing=True)
    deduplicated_df = drop_near_duplicates(docs)
    assert deduplicated_df.columns == docs.columns
    assert sorted(row.doc_id for row in deduplicated_df.collect()) == [1, 2, 4, 5, 6]


def test_empty_input_returns_no_groups(spark):
    assert find_near_duplicate_groups(documents(spark, [])).collect() == []


def test_edge_count_is_linear_in_group_size(spark):
    members_df = spark.range(20_000).selectExpr(
        "0L AS group", "id AS node", "id AS priority", "'same' AS payload"
    )
    members_df = members_df.selectExpr("*", "0 AS remoteness")
    edges_df = find_spanning_edges(
        members_df,
        lambda payloads: lambda index, candidates: np.ones(len(candidates), bool),
    )
    assert edges_df.count() == 19_999


def test_templated_documents_avoid_all_pairs_comparison(spark):
    comparisons = spark.sparkContext.accumulator(0)

    def with_counter(comparator):
        def count_and_compare(index, candidates):
            comparisons.add(len(candidates))
            return comparator(index, candidates)

        return count_and_compare

    class CountingSimilarityConfig(SimilarityConfig):
        def compare_signatures(self, signatures):
            return with_counter(super().compare_signatures(signatures))

        def compare_texts(self, texts):
            return with_counter(super().compare_texts(texts))

    groups_df = find_near_duplicate_groups(
        documents(spark, make_templated_documents(2000, 40, 70)),
        CountingSimilarityConfig(),
    )
    assert groups_df.where("is_first").count() == 1600
    assert comparisons.value < 50 * 2000


def test_pairs_at_threshold_almost_always_reach_min_collisions():
    collisions = np.random.default_rng(0).binomial(64, 0.8, 200_000)
    assert 32 < SimilarityConfig().least_collisions <= collisions.min()


@pytest.mark.parametrize("broadcast_keys", [0, 10])
def test_filters_documents_by_id_and_text_with_and_without_broadcast(
    spark, broadcast_keys
):
    docs = documents(spark, [(1, "a"), (1, "b"), (None, "a"), (2, None)])
    keys_df = select_keyed_texts(documents(spark, [(1, "b"), (None, "a")]))
    assert sort_rows(
        filter_documents_by_keys(docs, keys_df, False, broadcast_keys).collect()
    ) == [(1, "a"), (2, None)]
