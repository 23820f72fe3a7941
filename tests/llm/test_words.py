"""Tests that word and shingle hashes are equal exactly when the underlying strings are."""

import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from candlemill.llm.words import (
    ALPHANUMERIC_WORD,
    WHITESPACE_DELIMITED_WORD,
    build_shingles,
    iter_text_slices,
    hash_words,
)
from tests.llm.brute_force import shingle_set
from tests.llm.corpus import tokenize_words

TEXT_FRAGMENTS = [
    "a",
    "A",
    "b",
    "é",
    "É",
    "😀",
    "\x00",
    " ",
    "\n",
    "\x0b",
    "\xa0",
    ".",
    "7",
    "abcdefgh",
]
TEXTS = st.lists(
    st.none() | st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=30).map("".join),
    max_size=6,
)


@settings(database=None, deadline=None)
@given(TEXTS, st.sampled_from([WHITESPACE_DELIMITED_WORD, ALPHANUMERIC_WORD]))
def test_words_map_one_to_one_to_hashes(texts, word_regex):
    hashes = hash_words(pa.array(["skipped", *texts], pa.string())[1:], word_regex)
    word_lists = [tokenize_words(text, word_regex.pattern.decode()) for text in texts]
    assert hashes.sizes.tolist() == list(map(len, word_lists))
    pairs = set(zip(sum(word_lists, []), hashes.values.tolist()))
    assert (
        len(pairs)
        == len({word for word, _ in pairs})
        == len({word_hash for _, word_hash in pairs})
    )


@settings(database=None, deadline=None)
@given(TEXTS, st.integers(1, 5))
def test_hashed_shingles_preserve_intersection_sizes(texts, width):
    shingles = build_shingles(
        hash_words(pa.array(texts, pa.string())), width
    ).distinct()
    actual = [set(hashes.tolist()) for hashes in shingles.runs()]
    expected = [shingle_set(text, width) for text in texts]
    assert shingles.sizes.tolist() == list(map(len, expected))
    assert [len(a & b) for a in actual for b in actual] == [
        len(a & b) for a in expected for b in expected
    ]


@settings(database=None, deadline=None)
@given(TEXTS, st.integers(1, 40))
def test_slices_cover_each_text_exactly_once(texts, size):
    assert [
        text
        for batch in iter_text_slices(pa.array(texts, pa.string()), size)
        for text in texts[batch]
    ] == texts
