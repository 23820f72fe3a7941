"""Tests for benchmark decontamination. All benchmark items are synthetic."""

import pytest

from candlemill.llm.decontamination import (
    OverlapConfig,
    drop_contaminated,
    find_contamination,
)
from tests.llm import brute_force
from tests.llm.corpus import documents, sort_rows, make_edge_case_rows, generate_text

QUESTION = generate_text(700, 30, line_words=30).removesuffix(".").split()
BENCHMARK_ITEMS = [
    (1, " ".join(QUESTION)),
    (1, " ".join(QUESTION)),
    (20, " ".join(QUESTION[5:17])),
    (3, "Zebra"),
    (4, "two, WORDS"),
    (5, "a short item of six words"),
    (6, "la " * 14),
    (None, "nameless item"),
    (7, None),
    (8, "?!"),
]
ROWS = [
    (1, f"{generate_text(1, 40)} {'-'.join(QUESTION).title()} {generate_text(2, 40)}"),
    (2, " ".join(QUESTION[:9])),
    (3, " ".join(QUESTION[9:19])),
    (4, " ".join(QUESTION[20:])),
    (5, "zebras and one ZEBRA, two words, two"),
    (6, "words: a short item of six"),
    (7, "words. A short item of six words!"),
    (8, "La " * 500),
    (9, "the nameless item"),
    (9, "the nameless item"),
    (None, "zebra"),
    *make_edge_case_rows(),
]


def benchmark(spark, items: list[tuple]):
    return spark.createDataFrame(items, "item_id long, text string").selectExpr(
        "*", "0 AS window", "0 AS doc_id"
    )


@pytest.mark.parametrize("block_bytes", [1 << 20, 600])
def test_matches_brute_force_with_single_or_multiple_blocks(spark, block_bytes):
    docs = documents(spark, ROWS, clashing=True)
    result_df = find_contamination(
        docs, benchmark(spark, BENCHMARK_ITEMS), block_bytes=block_bytes
    )
    rows = result_df.select("doc_id", "n_words", "n_hit", "item_ids").collect()
    assert sort_rows(rows) == sort_rows(
        brute_force.compute_contamination(ROWS, BENCHMARK_ITEMS)
    )


def test_partial_containment_tolerates_any_single_word_substitution(spark):
    ngram = QUESTION[:10]
    rows = [(i, " ".join([*ngram[:i], "changed", *ngram[i + 1 :]])) for i in range(10)]
    docs = documents(spark, [*rows, (10, " ".join(ngram[::-1]))])
    items_df = benchmark(spark, [(1, " ".join(ngram))])
    result_df = find_contamination(docs, items_df, OverlapConfig(percent=60)).orderBy(
        "doc_id"
    )
    assert [row.n_hit for row in result_df.collect()] == [10] * 10 + [0]


def test_drops_only_contaminated_documents(spark):
    docs = documents(spark, ROWS, clashing=True)
    result_df = drop_contaminated(docs, benchmark(spark, BENCHMARK_ITEMS))
    expected = [
        row
        for row, (_, _, n_hit, _) in zip(
            ROWS, brute_force.compute_contamination(ROWS, BENCHMARK_ITEMS)
        )
        if not n_hit
    ]
    assert result_df.columns == docs.columns
    assert sort_rows(row[:2] for row in result_df.collect()) == sort_rows(expected)


def test_handles_empty_tables(spark):
    assert (
        find_contamination(
            documents(spark, []), benchmark(spark, BENCHMARK_ITEMS)
        ).collect()
        == []
    )
    result_df = find_contamination(documents(spark, [(1, "a b")]), benchmark(spark, []))
    assert result_df.select("n_words", "spans", "n_hit", "item_ids").collect() == [
        (2, [], 0, [])
    ]
