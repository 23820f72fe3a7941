"""Tests for secret detection and redaction. All keys and passwords are synthetic."""

import random
import string

import pytest
from pyspark.sql.functions import col

from candlemill.llm.expressions import redact
from candlemill.llm.secret_scan import max_window_entropy, with_secret_spans
from tests.llm import brute_force
from tests.llm.corpus import documents, make_edge_case_rows

TEXT_FRAGMENTS = [
    *"\"':= \n😀é.",
    "Token",
    "API_key",
    "passwd",
    "ſecret",
    "AKIA",
    "A1B2C3D4",
    "deadbeef",
    "0123",
    "x+/_-y",
]


def collect_findings(spark, *texts: str, **options) -> list[list[tuple]]:
    rows = sorted(
        with_secret_spans(documents(spark, list(enumerate(texts))), **options).collect()
    )
    return [
        [(span.kind, row.text[span.start : span.end]) for span in row.secret_spans]
        for row in rows
    ]


def test_rules_match_reference_regexes_on_random_and_edge_case_texts(spark):
    rng = random.Random(0)
    rows = [
        (doc_id, "".join(rng.choices(TEXT_FRAGMENTS + ["token="] * 3, k=120)))
        for doc_id in range(400)
    ]
    rows += [
        *make_edge_case_rows(),
        (-1, "é secret=0123456789abcdef " * 3000),
        (-2, "ab12" * 50_000),
    ]
    docs = documents(spark, rows, clashing=True)
    scanned_df = with_secret_spans(docs)
    actual = scanned_df.collect()
    assert scanned_df.columns == docs.columns and len(actual) == len(rows)
    for row in actual:
        assert [
            span[:3] for span in row.secret_spans if span.by_rule
        ] == brute_force.secrets(row.text)
    assert {span.kind for row in actual for span in row.secret_spans} == {
        "assign",
        "access",
        "hex",
        "entropy",
    }


def test_sliding_window_entropy_matches_brute_force(spark):
    rng = random.Random(1)
    values = [
        "".join(rng.choices("abcdef"[: 1 + size % 6], k=size)) for size in range(1, 80)
    ]
    df = spark.createDataFrame([(value,) for value in values], "value string")
    peaks = df.select(max_window_entropy(col("value"), "abcdef", window=8)).collect()
    assert [peak for (peak,) in peaks] == pytest.approx(
        [brute_force.peak_entropy(v, 8) for v in values], abs=1e-9
    )


@pytest.mark.parametrize(
    "alphabet",
    [
        "0123456789ABCDEF",
        string.ascii_uppercase + "234567",
        string.ascii_letters + string.digits + "+/",
    ],
)
def test_detects_random_keys_in_each_alphabet_without_keyword(spark, alphabet):
    rng = random.Random(2)
    keys = ["".join(rng.choices(alphabet, k=32)) for _ in range(200)]
    findings = collect_findings(spark, *(f"😀 use {key}." for key in keys))
    assert sum(spans == [("entropy", key)] for spans, key in zip(findings, keys)) >= 192


def test_detects_high_entropy_substring_in_low_entropy_string(spark):
    padded = "z1" * 300 + "Zx8Qp3Lm7Vt2Rk9Wd4Hs6B" + "z1" * 300
    assert collect_findings(spark, padded, "z1" * 600) == [[("entropy", padded)], []]


def test_allow_list_suppresses_false_positives_but_not_rule_matches(spark):
    negatives = [
        "TheQuickBrownFoxJumpsOverLazyDog",
        "usr/local/share/python3/quick_brown_fox",
        "3F2504E0-4F89-41D3-9A7C-B305E82C6301",
        "sha256-Zx8Qp3Lm7Vt2Rk9Wd4Hs6BJn5Yc1Gf0E",
        "Donaudampfschifffahrtsgesellschaftskapitaen",
    ]
    assert collect_findings(spark, *negatives, "token=EXAMPLEEXAMPLE") == [
        *[[]] * 5,
        [("assign", "token=EXAMPLEEXAMPLE")],
    ]
    assert all(collect_findings(spark, negatives[0], negatives[3], allow_list=()))


def test_redaction_masks_overlapping_spans_in_place(spark):
    docs = with_secret_spans(
        documents(spark, [(1, "😀 token=0123456789abcdef é"), (2, "clean"), (3, None)])
    )
    redacted_df = docs.orderBy("doc_id").select(
        redact(col("text"), col("secret_spans"), "*")
    )
    assert [text for (text,) in redacted_df.collect()] == [
        f"😀 {'*' * 22} é",
        "clean",
        None,
    ]


def test_empty_input_returns_no_rows(spark):
    assert collect_findings(spark) == []
