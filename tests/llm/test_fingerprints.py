"""Tests for lexicon construction and fingerprint invariance."""

import math
from collections import Counter

import pytest
from pyspark.sql.functions import col

from candlemill.llm.fingerprints import (
    build_lexicon,
    estimate_similarity,
    with_fingerprints,
)
from tests.llm.corpus import (
    documents,
    mutate_text,
    sort_rows,
    make_edge_case_rows,
    generate_text,
    tokenize_words,
)

TEXTS = [generate_text(seed, 400) for seed in range(300)]
DOCUMENT_FREQUENCIES = Counter(
    word for text in TEXTS for word in set(tokenize_words(text))
)
MID_FREQUENCY_WORDS = {
    word for word, count in DOCUMENT_FREQUENCIES.items() if 2 <= count <= 30
}


@pytest.fixture(scope="module")
def lexicon(spark):
    return build_lexicon(
        documents(spark, list(enumerate(TEXTS))), least_idf=math.log(300 / 30.5)
    )


def compute_similarities(spark, lexicon, pairs: list[tuple[str, str]]) -> list[float]:
    pairs_df = spark.createDataFrame(pairs, "one string, other string")
    result_df = with_fingerprints(
        pairs_df, lexicon, {"first": "one", "second": "other"}
    )
    return [
        value
        for (value,) in result_df.select(
            estimate_similarity(col("first"), col("second"))
        ).collect()
    ]


def test_lexicon_size_matches_mid_frequency_word_count(lexicon):
    assert lexicon.size == len(MID_FREQUENCY_WORDS)


def test_fingerprint_depends_only_on_set_of_lexicon_words(spark, lexicon):
    text = TEXTS[0]
    most_common_word = DOCUMENT_FREQUENCIES.most_common(1)[0][0]
    equivalents = [
        " ".join(reversed(text.split())),
        f"{text} {text}",
        f"{text} {most_common_word} unheardof",
    ]
    changed = f"{text} {min(MID_FREQUENCY_WORDS - set(tokenize_words(text)))}"
    *scores, changed_score = compute_similarities(
        spark, lexicon, [(text, other) for other in (*equivalents, changed)]
    )
    assert scores == [1, 1, 1] and 0.9 < changed_score < 1


def test_similarity_approximates_jaccard_of_lexicon_words(spark, lexicon):
    pairs = [
        (text, mutate_text(text, seed, 2 * seed))
        for seed, text in enumerate(TEXTS[:150])
    ]
    pairs += zip(TEXTS[150:200], TEXTS[200:])
    sets = [
        [set(tokenize_words(text)) & MID_FREQUENCY_WORDS for text in pair]
        for pair in pairs
    ]
    errors = [
        score - len(a & b) / len(a | b)
        for score, (a, b) in zip(compute_similarities(spark, lexicon, pairs), sets)
    ]
    assert (
        abs(sum(errors)) / len(errors) < 0.06
        and sum(map(abs, errors)) / len(errors) < 0.15
    )


def test_edge_case_fingerprints_match_with_and_without_broadcast(spark, lexicon):
    docs = documents(
        spark, [*make_edge_case_rows(), (1, TEXTS[1]), (2, "Two")], clashing=True
    )
    broadcast_df, joined_df = (
        with_fingerprints(docs, lexicon, broadcast_terms=limit) for limit in (10**6, 0)
    )
    assert broadcast_df.columns == joined_df.columns == docs.columns
    rows = broadcast_df.collect()
    assert (
        sort_rows(rows) == sort_rows(joined_df.collect()) and len(rows) == docs.count()
    )
    by_id = {row.doc_id: row.fingerprint for row in rows}
    assert (
        by_id[9001]
        == by_id[9002]
        == by_id[9003]
        != by_id[9004]
        == by_id[9005]
        != by_id[2]
    )


def test_empty_corpus_builds_empty_lexicon(spark):
    lexicon = build_lexicon(documents(spark, []))
    assert (
        lexicon.size == 0
        and with_fingerprints(documents(spark, []), lexicon).collect() == []
    )
    assert compute_similarities(spark, lexicon, [("a b", "B A"), ("a b", "c d")]) == [
        1,
        0,
    ]
