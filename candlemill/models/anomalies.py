"""Anomaly detection for daily bars, scored against a distribution fitted to the inliers."""

import math

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    covar_pop,
    datediff,
    forall,
    greatest,
    lag,
    last,
    lead,
    least,
    lit,
    log,
    log1p,
    percentile,
    sqrt,
    when,
)

from candlemill.operators.adjustments import log_cumulative_split_factor
from candlemill.operators.indicators import daily_window
from candlemill.schemas import DAILY_KEY, PRICE_COLUMNS
from candlemill.workspace import checkpoint_dataframe

# Prior scale of each feature, for histories that are too short or too flat to estimate it reliably.
FEATURES = {"gap": 0.01, "body": 0.015, "spread": 0.01, "activity": 0.4}

# Score penalty, added in quadrature, for each feature that is null because of a missing or invalid value.
INVALID_BAR_SCORE = 25.0

# Friday to Monday skips no session. Each missed day adds roughly the variance of ten overnight gaps.
_WEEKEND_DAYS = 3
_NIGHTS_PER_DAY = 10

_PRIOR_BARS = 10
_INLIER_THRESHOLD = 5.0
_MIN_LOG_SPLIT_RATIO = math.log(1.25)


def score_bars(bars: DataFrame, threshold: float = 15.0) -> DataFrame:
    """Return each bar's ``anomaly_score``, whether it exceeds ``threshold``, and the likely cause as ``finding``.

    Features are robustly scaled per ticker. The score is the Mahalanobis distance under a market-wide covariance,
    estimated from the bars that are inliers on every feature. Findings are ``normal``, ``bad_print`` (the bar is
    invalid, or its jump reverts on the next bar), ``unrecorded_split`` (an overnight jump that persists) and
    ``unusual``.
    """
    scaled = checkpoint_dataframe(_scale_per_ticker(compute_bar_features(bars)))
    means, whitening = _fit_whitening_transform(scaled)
    deviations = [
        coalesce(col(name) - float(mean), lit(0.0))
        for name, mean in zip(FEATURES, means)
    ]
    whitened = [
        sum(float(weight) * deviation for weight, deviation in zip(row, deviations))
        for row in whitening
    ]
    null_count = sum(col(name).isNull().cast("int") for name in FEATURES)
    squared_score = (
        sum(component**2 for component in whitened) + INVALID_BAR_SCORE**2 * null_count
    )

    is_anomaly = col("anomaly_score") > threshold
    has_jump = F.abs("jump") >= _MIN_LOG_SPLIT_RATIO
    finding = (
        when(~is_anomaly, "normal")
        .when(null_count > 0, "bad_print")
        .when(has_jump & (F.abs("next_jump") < F.abs("jump") / 2), "bad_print")
        .when(has_jump & col("next_jump").isNotNull(), "unrecorded_split")
        .otherwise("unusual")
    )
    scored = scaled.withColumn("anomaly_score", sqrt(squared_score))
    return scored.select(
        *DAILY_KEY,
        "anomaly_score",
        is_anomaly.alias("is_anomaly"),
        finding.alias("finding"),
    )


def compute_bar_features(bars: DataFrame) -> DataFrame:
    """Compute split-adjusted log features: overnight ``gap``, candle ``body``, ``spread`` and volume ``activity``.

    To keep a bad bar from affecting the next one, closes are clamped to their day's low-high range and the gap is
    measured from the nearer of the previous two closes. Gaps are scaled down after missed sessions, when larger
    moves are expected.
    """
    window = daily_window()
    log_bars = bars.withColumn("shares", log_cumulative_split_factor())
    log_bars = log_bars.withColumns(
        {name: log(name) + col("shares") for name in PRICE_COLUMNS}
    )
    open_, high, low, close = map(col, PRICE_COLUMNS)
    level = col("level")
    last_level = col("last_level")
    preceding_window = window.rowsBetween(Window.unboundedPreceding, -1)
    log_bars = log_bars.withColumn(
        "level", least(greatest(close, least(low, high)), greatest(low, high))
    )
    log_bars = log_bars.withColumn(
        "last_level", last(level, ignorenulls=True).over(preceding_window)
    )

    gap_lag1 = open_ - last_level
    gap_lag2 = open_ - lag(last_level).over(window)
    jump = when(
        F.abs(gap_lag2) < F.abs(gap_lag1) - _MIN_LOG_SPLIT_RATIO / 2, gap_lag2
    ).otherwise(gap_lag1)
    is_consistent = (low <= least(open_, close)) & (greatest(open_, close) <= high)
    missed_days = greatest(
        datediff("bar_date", lag("bar_date").over(window)) - _WEEKEND_DAYS, lit(0)
    )
    gap_scale = sqrt(1 + _NIGHTS_PER_DAY * missed_days)
    return log_bars.withColumn("jump", jump).select(
        *DAILY_KEY,
        "jump",
        (lead(level).over(window) - last_level).alias("next_jump"),
        when(last_level.isNull(), 0.0).otherwise(col("jump") / gap_scale).alias("gap"),
        (close - open_).alias("body"),
        when(is_consistent, high - low).alias("spread"),
        (log1p("volume") - col("shares")).alias("activity"),
    )


def _scale_per_ticker(features: DataFrame) -> DataFrame:
    ticker_window = Window.partitionBy("ticker")
    quartiles = {
        f"{name}_quartiles": percentile(name, [0.25, 0.5, 0.75]).over(ticker_window)
        for name in FEATURES
    }
    data_weight = col("bars") / (col("bars") + _PRIOR_BARS)

    def robust_z_score(name: str) -> Column:
        q1, median, q3 = (col(f"{name}_quartiles")[index] for index in range(3))
        return (col(name) - median) / (
            data_weight * (q3 - q1) / 1.349 + (1 - data_weight) * FEATURES[name]
        )

    with_stats = features.withColumns(
        {**quartiles, "bars": F.count("*").over(ticker_window)}
    )
    return with_stats.withColumns(
        {name: robust_z_score(name) for name in FEATURES}
    ).select(*features.columns)


def _fit_whitening_transform(scaled: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """Return the inlier mean and the matrix that maps centred features to uncorrelated, unit-variance scores."""
    inliers = scaled.where(
        forall(array(*FEATURES), lambda score: F.abs(score) < _INLIER_THRESHOLD)
    )
    count, means, covariances = inliers.agg(
        F.count("*"),
        array(*map(avg, FEATURES)),
        array(*(covar_pop(first, second) for first in FEATURES for second in FEATURES)),
    ).first()
    num_features = len(FEATURES)
    if not count:
        return np.zeros(num_features), np.eye(num_features)
    # Shrink towards the identity to keep the covariance invertible when bars are few or identical.
    shrinkage = max(_PRIOR_BARS / (count + _PRIOR_BARS), 0.01)
    cov = (1 - shrinkage) * np.reshape(
        covariances, (num_features, num_features)
    ) + shrinkage * np.eye(num_features)
    return np.array(means), np.linalg.inv(np.linalg.cholesky(cov))
