"""Tests for the quality classifier. The low-quality samples are deliberately corrupted."""

import numpy as np
import pyarrow as pa
import pytest

from candlemill.llm.quality import (
    FourierFeatures,
    fit_quality_model,
    fit_isotonic_regression,
    compute_text_statistics,
    with_quality_score,
)
from tests.llm.corpus import documents, make_edge_case_rows, generate_text


def sample(seed: int) -> tuple[str, int]:
    text = generate_text(seed, 30 + seed * 37 % 400)
    corrupted = {
        0: text.upper().replace(" ", "!! "),
        1: text.replace(" ", " | "),
        2: f"{text.split()[0]} " * (seed + 20),
    }
    return corrupted.get(seed % 8, text), int(seed % 8 not in corrupted)


def labels(spark, rows: list[tuple]):
    return spark.createDataFrame(rows, "doc_id long, quality int").selectExpr(
        "*", "'x' AS text", "'y' AS target"
    )


@pytest.fixture(scope="module")
def model(spark):
    docs = documents(
        spark,
        [*((seed, sample(seed)[0]) for seed in range(400)), *make_edge_case_rows()],
        clashing=True,
    )
    label_rows = [(seed, sample(seed)[1]) for seed in range(400)]
    return fit_quality_model(
        docs,
        labels(
            spark, [*label_rows, label_rows[0], (None, 1), (9004, None), (12345, 0)]
        ),
    )


def test_fourier_features_approximate_gaussian_kernel():
    points = np.random.default_rng(0).normal(5, 1, (30, 3))
    scales = np.array([1.0, 2.0, 3.0])
    features = FourierFeatures.draw(20_000, points.mean(axis=0), scales, seed=1)(
        points
    )[:, :-1]
    kernel = np.exp(-(((points[:, None] - points) / scales) ** 2).sum(axis=2) / 2)
    assert np.abs(features @ features.T - kernel).max() < 0.04


def test_aggregated_normal_equations_match_full_ridge_solution(model):
    texts, targets = zip(*map(sample, range(400)))
    features = model.features(compute_text_statistics(pa.array(texts)))
    assert features.T @ (targets - features @ model.weights) == pytest.approx(
        0.1 * model.weights, abs=1e-7
    )


def test_isotonic_regression_pools_adjacent_violators():
    scores, probabilities = fit_isotonic_regression(
        np.array([(1, 0.0, 0), (1, 0.2, 1), (3, 1.8, 1), (2, 2.0, 2)])
    )
    assert (scores.tolist(), probabilities.tolist()) == ([0, 0.5, 1], [0, 0.5, 1])


def test_classifies_unseen_documents_accurately(spark, model):
    scored_df = with_quality_score(
        documents(spark, [(seed, sample(seed)[0]) for seed in range(400, 600)]), model
    )
    assert (
        sum((row.score >= 0.7) == sample(row.doc_id)[1] for row in scored_df.collect())
        >= 196
    )


def test_edge_case_scores_are_valid_probabilities_and_equal_for_identical_texts(
    spark, model
):
    docs = documents(spark, make_edge_case_rows(), clashing=True)
    scored_df = with_quality_score(docs, model)
    rows = scored_df.collect()
    assert scored_df.columns == docs.columns and len(rows) == len(make_edge_case_rows())
    assert all(0 <= row.score <= 1 for row in rows)
    assert len({(row.text or "", round(row.score, 12)) for row in rows}) == len(
        {row.text or "" for row in rows}
    )


@pytest.mark.parametrize(
    ("marks", "expected"), [([], 0.5), ([(1, 1)], 1.0), ([(1, 0), (2, 0)], 0.0)]
)
def test_insufficient_labels_produce_constant_score(spark, marks, expected):
    docs = documents(spark, [(1, "some text"), (2, None)])
    model = fit_quality_model(docs, labels(spark, marks))
    assert {row.score for row in with_quality_score(docs, model).collect()} == {
        expected
    }
    assert with_quality_score(documents(spark, []), model).collect() == []
