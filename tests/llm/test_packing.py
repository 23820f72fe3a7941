"""Tests for tokenisation, pack planning and sequence packing."""

import os
from collections import Counter
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from candlemill.llm.pack_patterns import (
    pack_best_fit,
    fit_repeats,
    generate_full_patterns,
    plan_packs,
    round_repeats,
)
from candlemill.llm.packing import assemble_sequences, tokenise_into_pieces, pack_pieces
from candlemill.llm.tokenising import make_text_encoder
from tests.llm.corpus import documents, make_edge_case_rows, generate_text

TEXT_FRAGMENTS = [
    *"aAJéÉßΣİ東😀.,'!7 \t\n\x0b\x1c\x00\xa0\u030c\u0301",
    "'s",
    "'LL",
    "<|endoftext|>",
    "<|ENDOFTEXT|>",
    "word",
]


def tokenizer_path(name: str = "word_bpe_49k.json") -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_cached_word_encoding_matches_full_text_encoding(name):
    tokenizer = Tokenizer.from_file(tokenizer_path(name))
    encode = make_text_encoder(Path(tokenizer_path(name)).read_text(encoding="utf-8"))

    @settings(database=None, deadline=None, max_examples=300)
    @given(
        st.lists(
            st.none()
            | st.text()
            | st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=25).map("".join),
            max_size=5,
        )
    )
    def assert_token_ids_match(texts):
        expected = [
            tokenizer.encode(text or "", add_special_tokens=False).ids for text in texts
        ]
        assert [
            token_ids.tolist()
            for token_ids in encode(pa.array(texts, pa.string())).runs()
        ] == expected

    assert_token_ids_match()


@settings(database=None, deadline=None)
@given(
    st.dictionaries(st.integers(1, 40), st.integers(1, 10) | st.integers(1, 10**12)),
    st.integers(1, 6),
)
def test_plan_exactly_covers_length_histogram(counts, depth):
    histogram = np.array([counts.get(length, 0) for length in range(41)])
    planned_counts = Counter()
    for pattern, repeats in plan_packs(histogram, depth):
        assert (
            repeats > 0 and 0 < sum(length * copies for length, copies in pattern) <= 40
        )
        for length, copies in pattern:
            planned_counts[length] += copies * repeats
    assert planned_counts == counts


def test_fitted_patterns_cover_most_pieces_with_minimal_padding():
    lengths = (
        np.random.default_rng(0).lognormal(4.5, 0.9, 200_000).astype(int) % 512 + 1
    )
    histogram = np.bincount(lengths, minlength=513)
    packs, residual = round_repeats(
        *fit_repeats(generate_full_patterns(histogram, 6), histogram), histogram
    )
    assert residual.sum() < 0.15 * len(lengths)
    assert (
        sum(pack.repeats for pack in packs + pack_best_fit(residual))
        < 1.001 * lengths.sum() / 512
    )


def test_packing_round_trips_all_pieces_of_edge_case_documents(spark):
    rows = [
        *((doc_id, generate_text(doc_id, doc_id)) for doc_id in range(60)),
        *[(77, "a tie")] * 300,
        *make_edge_case_rows(),
    ]
    pieces_df = tokenise_into_pieces(
        documents(spark, rows, clashing=True), tokenizer_path(), capacity=128, end_id=1
    )
    packed_df = pack_pieces(
        pieces_df.selectExpr("*", "'x' AS offset", "'y' AS rank", "'z' AS row"),
        capacity=128,
    )
    assert packed_df.select("rank", "row").distinct().collect() == [("y", "z")]

    tokenizer = Tokenizer.from_file(tokenizer_path())
    expected = Counter()
    actual = Counter()
    for doc_id, text in rows:
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]
        expected.update(
            (doc_id, *ids[start : start + 128]) for start in range(0, len(ids), 128)
        )
    for sequence in assemble_sequences(packed_df).collect():
        ids = np.frombuffer(sequence.ids, "<u4")
        assert len(ids) <= 128 and sequence.offsets[0] == 0
        pieces = np.split(ids, sequence.offsets[1:])
        actual.update(
            (doc_id, *piece.tolist()) for doc_id, piece in zip(sequence.doc_ids, pieces)
        )
    assert actual == expected


def test_empty_input_returns_no_pieces(spark):
    assert (
        pack_pieces(
            tokenise_into_pieces(documents(spark, []), tokenizer_path(), 128, 1), 128
        ).collect()
        == []
    )


def test_rejects_oversized_and_null_length_pieces(spark):
    with pytest.raises(ValueError, match="2 pieces"):
        pack_pieces(
            spark.createDataFrame([(5,), (9,), (None,)], "length int"), capacity=8
        )
