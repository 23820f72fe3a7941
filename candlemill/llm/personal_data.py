"""Detect personal data (PII) with weak supervision. Text is scanned using only built-in Spark functions.

Regexes generate candidates, and labelers vote on each based on its shape, checksum, gazetteers and preceding words.
Votes across the whole corpus are used to estimate each labeler's reliability and derive soft labels. A classifier
trained on those labels then scores every candidate.
"""

import operator
from functools import reduce
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_prepend,
    concat,
    inline,
    lit,
    map_from_arrays,
    struct,
    tanh,
    transform,
    zip_with,
)

from candlemill.llm.expressions import find_matches, sort_spans, let, span
from candlemill.llm.frames import text_or_empty
from candlemill.llm.personal_data_labelers import DETECTORS, LABELERS, PiiDetector
from candlemill.llm.weak_supervision import (
    Cases,
    estimate_reliabilities,
    fit_classifier,
)

KINDS = tuple(dict.fromkeys(detector.kind for detector in DETECTORS.values()))
RULE_KINDS = tuple(detector.kind for detector in DETECTORS.values() if detector.rule)

# Binary classifier features used alongside the votes, as (match field, regex) pairs.
_FEATURE_PATTERNS = (
    ("before", r"[\p{L}\p{N}_/]$"),
    ("before", r"[:=]\s*$"),
    ("after", r"^[\p{L}\p{N}_/]"),
    ("value", r"(.)\1{3}"),
)


class SpanModel(NamedTuple):
    """Fitted model for one detector: each labeler's estimated reliability, and the classifier's bias and weights."""

    reliabilities: dict[str, float]
    weights: list[float]


def fit_span_models(docs: DataFrame) -> dict[str, SpanModel]:
    """Fit one model per detector on all candidates in the corpus. A detector with no candidates keeps its priors."""
    candidates = docs.select(inline(_find_all_candidates(text_or_empty())))
    # Votes and features are discrete, so this collects at most 2 * 3^4 * 2^4 groups per detector.
    evidence_counts = sorted(
        candidates.groupBy("finder", "evidence", "by_rule").count().collect()
    )
    models = {}
    for name in DETECTORS:
        rows = [
            [*evidence, by_rule, count]
            for detector, evidence, by_rule, count in evidence_counts
            if detector == name
        ]
        table = np.array(rows, float).reshape(
            -1, len(LABELERS) + len(_FEATURE_PATTERNS) + 2
        )
        cases = Cases(
            table[:, : len(LABELERS)],
            table[:, len(LABELERS) : -2],
            table[:, -2] > 0,
            table[:, -1],
        )
        reliabilities = estimate_reliabilities(cases)
        weights = fit_classifier(cases, reliabilities)
        models[name] = SpanModel(
            dict(zip(LABELERS, reliabilities.tolist())), weights.tolist()
        )
    return models


def with_personal_spans(
    docs: DataFrame, models: dict[str, SpanModel], threshold: float = 0.5
) -> DataFrame:
    """Add ``personal_spans``, the PII spans detected in each full ``text``, sorted by position.

    Email addresses, IP addresses, card numbers with a valid checksum and international phone numbers are always
    reported, with ``by_rule`` set. Any other candidate is reported if the classifier's ``score`` reaches ``threshold``.
    Offsets are in code points with exclusive ends. Spans from different detectors may overlap.

    Null and empty texts have no spans. All rows are preserved, and duplicates get identical spans. Other columns are
    preserved; an existing ``personal_spans`` column is replaced.
    """
    kinds = map_from_arrays(
        lit(list(models)), lit([DETECTORS[name].kind for name in models])
    )
    weights = map_from_arrays(
        lit(list(models)), array(*(lit(model.weights) for model in models.values()))
    )

    def score_candidate(candidate: Column) -> Column:
        inputs = array_prepend(candidate["evidence"], 1)
        terms = zip_with(
            inputs, weights[candidate["finder"]], lambda value, weight: value * weight
        )
        score = (
            1 + tanh(aggregate(terms, lit(0.0), lambda acc, term: acc + term) / 2)
        ) / 2
        return span(kinds[candidate["finder"]], candidate, candidate["by_rule"], score)

    scored = transform(_find_all_candidates(text_or_empty()), score_candidate)
    accepted = F.filter(
        scored,
        lambda candidate: candidate["by_rule"] | (candidate["score"] >= threshold),
    )
    return docs.withColumn("personal_spans", sort_spans(accepted, KINDS))


def _find_all_candidates(text: Column) -> Column:
    """Return the candidates from all detectors, each with its votes and features in ``evidence``."""
    prefilters = list(dict.fromkeys(detector.needs for detector in DETECTORS.values()))
    prefilter_results = array(
        *(
            reduce(operator.or_, map(text.contains, substrings))
            for substrings in prefilters
        )
    )

    def run_detectors(passed: Column) -> Column:
        candidates = (
            _run_detector(
                name, detector, text, passed[prefilters.index(detector.needs)]
            )
            for name, detector in DETECTORS.items()
        )
        return concat(*candidates)

    return let(prefilter_results, run_detectors)


def _run_detector(
    name: str, detector: PiiDetector, text: Column, passes_prefilter: Column
) -> Column:
    def build_candidate(match: Column) -> Column:
        features = (
            match[field].rlike(pattern).cast("int")
            for field, pattern in _FEATURE_PATTERNS
        )
        return struct(
            lit(name).alias("finder"),
            match["start"].alias("start"),
            match["end"].alias("end"),
            (detector.rule(match["value"]) if detector.rule else lit(False)).alias(
                "by_rule"
            ),
            array(*detector.votes(match), *features).alias("evidence"),
        )

    matches = find_matches(text, detector.pattern, passes_prefilter)
    if detector.plausible:
        matches = F.filter(matches, lambda match: detector.plausible(match["value"]))
    return transform(matches, build_candidate)
