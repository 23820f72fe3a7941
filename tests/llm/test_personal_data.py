"""Tests for personal data (PII) detection. All names, addresses and numbers are synthetic."""

import random

import numpy as np
import pytest

from candlemill.llm.personal_data import fit_span_models, with_personal_spans
from candlemill.llm.weak_supervision import (
    PRIOR_POSITIVE_RATE,
    Cases,
    estimate_reliabilities,
    fit_classifier,
)
from tests.llm import brute_force
from tests.llm.corpus import documents, make_edge_case_rows, generate_text

TEXT_FRAGMENTS = [
    *"@@..--  +()_%😀é\n",
    "ab",
    "1",
    "25",
    "256",
    "007",
    ".4",
    "4111 1111 1111 1111",
    "+1 (555) 010",
    "x.org",
]


def collect_findings(spark, *texts: str) -> list[list[tuple]]:
    docs = documents(spark, list(enumerate(texts)))
    rows = sorted(with_personal_spans(docs, fit_span_models(docs)).collect())
    return [
        [(span.kind, row.text[span.start : span.end]) for span in row.personal_spans]
        for row in rows
    ]


def test_rules_match_reference_regexes_on_random_and_edge_case_texts(spark):
    rng = random.Random(0)
    rows = [
        (doc_id, "".join(rng.choices(TEXT_FRAGMENTS, k=150))) for doc_id in range(500)
    ]
    rows += [
        *make_edge_case_rows(),
        (-1, "a@b.c_d@e.f 1.2.3.4.5.6.7.8 999.1.1.1.1 0001.2.3.4"),
        (-2, "é 1.2.3.4, " * 2000),
    ]
    docs = documents(spark, rows, clashing=True)
    scanned_df = with_personal_spans(docs, fit_span_models(docs))
    actual = scanned_df.collect()
    assert scanned_df.columns == docs.columns and len(actual) == len(rows)
    for row in actual:
        assert [
            span[:3] for span in row.personal_spans if span.by_rule
        ] == brute_force.personal_data(row.text)
    assert {span.kind for row in actual for span in row.personal_spans} >= {
        "email",
        "ip",
        "card",
        "phone",
    }


def test_long_repetitive_input_does_not_overflow_stack(spark):
    long_email = "x@" + "a." * 100_000 + "a"
    assert collect_findings(spark, "1 " * 200_000, "a" * 400_000 + "@", long_email) == [
        [],
        [],
        [("email", long_email)],
    ]


def test_weak_supervision_detects_pii_missed_by_rules_without_false_positives(spark):
    positives = {
        "Dear Maria Okonkwo, welcome": ("name", "Maria Okonkwo"),
        "please call 555-010-4477 today": ("phone", "555-010-4477"),
        "her SSN is 123-45-6789": ("ssn", "123-45-6789"),
        "he lives at 12 Orchard Road": ("address", "12 Orchard Road"),
        "write to jo [at] example [dot] org": ("email", "jo [at] example [dot] org"),
    }
    negatives = [
        "The Grand Central terminal",
        "order 9781234567890123",
        "serial 123.456.7890",
        generate_text(1, 300),
    ]
    assert collect_findings(spark, *positives, *negatives) == [
        *([span] for span in positives.values()),
        *[[]] * 4,
    ]


def test_reliabilities_are_recovered_without_labels_and_classifier_beats_majority_vote():
    rng = np.random.default_rng(0)
    reliabilities = np.array([0.95, 0.85, 0.7, 0.55])
    y_true = rng.random(40_000) < PRIOR_POSITIVE_RATE
    is_correct = rng.random((len(y_true), 4)) < reliabilities
    has_vote = rng.random((len(y_true), 4)) < 0.6
    votes = np.where(is_correct == y_true[:, None], 1, -1) * has_vote
    features = ((rng.random(len(y_true)) < 0.9) == y_true)[:, None]
    cases = Cases(votes, features, np.zeros(len(y_true), bool), np.ones(len(y_true)))

    estimated = estimate_reliabilities(cases)
    assert estimated == pytest.approx(reliabilities, abs=0.02)
    weights = fit_classifier(cases, estimated)
    y_pred = np.column_stack([np.ones(len(y_true)), votes, features]) @ weights > 0
    assert weights[-1] > 0
    assert (y_pred == y_true).mean() > ((votes.sum(axis=1) > 0) == y_true).mean() + 0.02


def test_empty_input_returns_no_rows(spark):
    assert collect_findings(spark) == []
