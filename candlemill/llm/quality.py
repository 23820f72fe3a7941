"""A quality classifier using kernel ridge regression over text statistics, with calibrated scores.

Random Fourier features (Rahimi and Recht, 2007) approximate a Gaussian kernel. The normal equations are summed per
partition, so all labelled documents are used and only a fixed-size matrix is collected. Isotonic regression calibrates
ridge scores into probabilities. It is fitted to leave-one-out scores, which behave like those of unseen documents.
"""

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    avg,
    col,
    count,
    floor,
    greatest,
    least,
    lit,
    stddev_pop,
)

from candlemill.llm.frames import select_keyed_texts, stored
from candlemill.llm.words import (
    WHITESPACE_DELIMITED_WORD,
    Ragged,
    build_byte_class_table,
    hash_spans,
    locate_words,
    build_shingles,
    iter_text_slices,
    to_utf8_bytes,
)
from candlemill.operators.lookups import look_up

_BYTE_RATIO_PATTERNS = {
    "capitals": rb"[A-Z]",
    "digits": rb"[0-9]",
    "stops_and_commas": rb"[.,]",
    "symbols": rb"[!-+/:-@\[-`{-~-]",
}
STATISTICS = (
    *_BYTE_RATIO_PATTERNS,
    "log_words",
    "log_word_length",
    "log_words_per_line",
    "short_words",
    "stuttered_words",
    "distinct_words",
    "distinct_shingles",
)

_CALIBRATION_BINS = 500


@dataclass(frozen=True)
class FourierFeatures:
    """Random Fourier feature map: cosines of random projections of standardised statistics, plus a bias term."""

    projections: np.ndarray
    phases: np.ndarray

    @classmethod
    def draw(
        cls, feature_count: int, means: np.ndarray, scales: np.ndarray, seed: int
    ) -> "FourierFeatures":
        rng = np.random.default_rng(seed)
        projections = rng.standard_normal((len(means), feature_count)) / scales[:, None]
        return cls(
            projections, rng.uniform(0, 2 * np.pi, feature_count) - means @ projections
        )

    def __call__(self, statistics: np.ndarray) -> np.ndarray:
        cosines = np.sqrt(2 / len(self.phases)) * np.cos(
            statistics @ self.projections + self.phases
        )
        return np.column_stack([cosines, np.ones(len(statistics))])


@dataclass(frozen=True)
class QualityModel:
    """A fitted ridge model and the interpolation points of its calibration curve."""

    features: FourierFeatures
    weights: np.ndarray
    ridge_scores: np.ndarray
    probabilities: np.ndarray

    def score(self, texts: pa.Array) -> np.ndarray:
        raw_scores = [
            self.features(compute_text_statistics(texts[part])) @ self.weights
            for part in iter_text_slices(texts)
        ]
        return np.interp(
            np.concatenate([[], *raw_scores]), self.ridge_scores, self.probabilities
        )


def compute_text_statistics(texts: pa.Array) -> np.ndarray:
    """Return one row of ``STATISTICS`` per full text. Null and empty texts yield all zeros."""
    text_bytes = to_utf8_bytes(texts)
    data = text_bytes.values.tobytes()
    starts, lengths = locate_words(data, text_bytes.bounds, WHITESPACE_DELIMITED_WORD)
    words = Ragged(hash_spans(data.lower(), starts.values, lengths), starts.bounds)
    shingles = build_shingles(words, 3)
    word_counts = np.maximum(words.sizes, 1)

    def count_bytes(pattern: bytes) -> np.ndarray:
        return text_bytes.where(
            np.frombuffer(
                data.translate(build_byte_class_table(re.compile(pattern))), bool
            )
        ).sizes

    repeats_previous_word = (words.values == np.roll(words.values, 1)) & (
        words.places() > 0
    )
    return np.column_stack(
        [
            *(
                np.sqrt(count_bytes(pattern) / np.maximum(text_bytes.sizes, 1))
                for pattern in _BYTE_RATIO_PATTERNS.values()
            ),
            np.log1p(words.sizes),
            np.log1p(words.sums(lengths) / word_counts),
            np.log1p(words.sizes / (count_bytes(rb"\n") + 1)),
            words.sums(lengths <= 3, np.int64) / word_counts,
            words.sums(repeats_previous_word, np.int64) / word_counts,
            words.distinct().sizes / word_counts,
            shingles.distinct().sizes / np.maximum(shingles.sizes, 1),
        ]
    )


def fit_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    feature_count: int = 256,
    bandwidth: float = 4.0,
    penalty: float = 0.1,
) -> QualityModel:
    """Fit a model that predicts ``labels.quality`` (1 is good) from text, using all labelled documents.

    ``bandwidth`` is the kernel bandwidth, in standard deviations of the statistics. Labels that are null or have no
    ``doc_id`` are ignored, multiple labels for one id are averaged, and each duplicate document is a separate example.
    If no documents are labelled, the model always predicts 0.5.
    """
    targets = (
        labels.groupBy("doc_id")
        .agg(avg(col("quality").cast("double")).alias("target"))
        .dropna()
    )
    doc_stats = (
        select_keyed_texts(docs)
        .select("doc_id", "text")
        .mapInArrow(
            _compute_batch_statistics,
            ", ".join(["doc_id long", *(f"{name} double" for name in STATISTICS)]),
        )
    )
    examples = stored(
        look_up(doc_stats, targets, ["doc_id"]).select(*STATISTICS, "target"),
        "quality-examples",
    )

    moments = (
        examples.agg(*map(avg, STATISTICS), *map(stddev_pop, STATISTICS))
        .fillna(0)
        .first()
    )
    means, stddevs = np.reshape(moments, (2, -1))
    features = FourierFeatures.draw(
        feature_count, means, bandwidth * np.maximum(stddevs, 0.05), seed=0
    )

    equations = _compute_normal_equations(examples, features, feature_count + 1)
    gram_inverse = np.linalg.pinv(
        equations[:, :-1] + penalty * np.eye(len(equations)), hermitian=True
    )
    weights = gram_inverse @ equations[:, -1]
    return QualityModel(
        features,
        weights,
        *fit_isotonic_regression(
            _compute_leave_one_out_bins(examples, features, weights, gram_inverse)
        ),
    )


def with_quality_score(
    docs: DataFrame, model: QualityModel, output_col: str = "score"
) -> DataFrame:
    """Add the probability, from 0 to 1, that each full ``text`` is good quality. Null is scored as an empty string.

    The score depends only on the text, so identical texts get the same score. All rows and columns are preserved;
    an existing ``output_col`` column is replaced.
    """

    @arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        return pa.array(model.score(texts))

    return docs.withColumn(output_col, score("text"))


def fit_isotonic_regression(bins: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Fit an isotonic regression with the pool adjacent violators algorithm (PAVA).

    Each row of ``bins`` is (count, score sum, label sum). Returns the mean score and mean label of each pool.
    """
    pools = []
    for pool in bins:
        while pools and pools[-1][2] * pool[0] > pool[2] * pools[-1][0]:
            pool = pool + pools.pop()
        pools.append(pool)
    counts, score_sums, label_sums = np.array(pools or [(1, 0.5, 0.5)]).T
    return score_sums / counts, np.clip(label_sums / counts, 0, 1)


def _compute_batch_statistics(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for rows in (
        batch[part] for batch in batches for part in iter_text_slices(batch["text"])
    ):
        yield pa.record_batch(
            {
                "doc_id": rows["doc_id"],
                **dict(zip(STATISTICS, compute_text_statistics(rows["text"]).T)),
            }
        )


def _extract_features_and_targets(
    batch: pa.RecordBatch, features: FourierFeatures
) -> tuple[np.ndarray, np.ndarray]:
    return (
        features(np.column_stack([batch[name].to_numpy() for name in STATISTICS])),
        batch["target"].to_numpy(),
    )


def _compute_normal_equations(
    examples: DataFrame, features: FourierFeatures, size: int
) -> np.ndarray:
    """Compute ``[X'X, X'y]``, summing per partition and then per matrix row so that only the total is collected."""

    def to_batches(equations: np.ndarray) -> Iterator[pa.RecordBatch]:
        indices = np.flatnonzero(equations.any(axis=1))
        yield pa.record_batch(
            {
                "number": indices,
                "terms": pa.array(list(equations[indices]), pa.list_(pa.float64())),
            }
        )

    def sum_examples(batches: Iterator[pa.RecordBatch]) -> np.ndarray:
        equations = np.zeros((size, size + 1))
        for inputs, targets in (
            _extract_features_and_targets(batch, features) for batch in batches
        ):
            equations += inputs.T @ np.column_stack([inputs, targets])
        return equations

    def merge_sums(batches: Iterator[pa.RecordBatch]) -> np.ndarray:
        equations = np.zeros((size, size + 1))
        for batch in batches:
            np.add.at(
                equations,
                batch["number"].to_numpy(),
                batch["terms"].flatten().to_numpy().reshape(-1, size + 1),
            )
        return equations

    schema = "number long, terms array<double>"
    partial_sums = examples.mapInArrow(
        lambda batches: to_batches(sum_examples(batches)), schema
    )
    totals = partial_sums.repartition("number").mapInArrow(
        lambda batches: to_batches(merge_sums(batches)), schema
    )
    return merge_sums(totals.toArrow().to_batches())


def _compute_leave_one_out_bins(
    examples: DataFrame,
    features: FourierFeatures,
    weights: np.ndarray,
    gram_inverse: np.ndarray,
) -> np.ndarray:
    """Compute closed-form leave-one-out ridge scores and aggregate them into narrow calibration bins."""

    def score_leave_one_out(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for inputs, targets in (
            _extract_features_and_targets(batch, features) for batch in batches
        ):
            leverage = np.einsum("ij,ij->i", inputs @ gram_inverse, inputs)
            yield pa.record_batch(
                {
                    "raw": (inputs @ weights - leverage * targets) / (1 - leverage),
                    "target": targets,
                }
            )

    bin_index = floor(greatest(lit(0), least(lit(1), "raw")) * _CALIBRATION_BINS)
    scores = examples.mapInArrow(score_leave_one_out, "raw double, target double")
    bins = (
        scores.groupBy(bin_index)
        .agg(count("*"), F.sum("raw"), F.sum("target"))
        .collect()
    )
    return np.array(sorted(bins), float).reshape(-1, 4)[:, 1:]
