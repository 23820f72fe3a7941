"""Calm/turbulent regime detection with a two-state hidden Markov model (HMM) per ticker, fitted by Baum-Welch."""

from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import col, last, log, when

from candlemill.operators.adjustments import log_cumulative_split_factor
from candlemill.operators.histories import Panel, apply_kernel_per_bar
from candlemill.operators.indicators import daily_window
from candlemill.schemas import DAILY_KEY


class _HmmParams(NamedTuple):
    """HMM parameters, shaped (state, ticker) for ``stay`` and (state, feature, ticker) otherwise. State 0 is calm."""

    stay: np.ndarray
    means: np.ndarray
    variances: np.ndarray


# Prior for standardised returns and log volumes. It initialises every fit and regularises it with a few
# pseudo-observations, which prevents a state from collapsing on short or flat histories.
_PRIOR = _HmmParams(
    stay=np.array([0.97, 0.92])[:, None],
    means=np.array([[0.0, -0.15], [0.0, 0.5]])[:, :, None],
    variances=np.array([[0.7, 1.0], [3.0, 1.0]])[:, :, None],
)
_PRIOR_BARS = 5
_PRIOR_STEPS = 30
_OUTLIER_LIMIT = 5.0

# Log-likelihood weights for return and volume. Volume is strongly correlated with the same day's price move; at full
# weight, every high-volume day would trigger a regime switch.
_EVIDENCE_WEIGHTS = np.array([1.0, 0.25])[:, None]


def label_regimes(bars: DataFrame, tolerance: float = 1e-7) -> DataFrame:
    """Label each bar with its ``regime`` and ``p_turbulent``, the smoothed probability given the full history.

    Features are split-adjusted log returns and log volumes, robustly scaled per ticker and clipped so that a bad
    print doesn't form its own regime. Bars without a valid close or volume are labelled from the remaining data.
    ``p_turbulent_live`` is the filtered probability, conditioned only on bars up to the current one but using the
    same fitted model. Each ticker's fit iterates until every parameter changes by less than ``tolerance``.
    """
    preceding_window = daily_window().rowsBetween(Window.unboundedPreceding, -1)
    log_shares = col("log_shares")
    level = col("level")
    observations = bars.withColumn(
        "log_shares", log_cumulative_split_factor()
    ).withColumns(
        {
            "level": log("close_price") + log_shares,
            "log_volume": log("volume") - log_shares,
        }
    )
    observations = observations.withColumn(
        "log_return", level - last(level, ignorenulls=True).over(preceding_window)
    )

    def kernel(panel: Panel) -> dict[str, np.ndarray]:
        features = np.stack(
            [
                _compute_robust_z_scores(panel["log_return"]),
                _compute_robust_z_scores(panel["log_volume"]),
            ],
            axis=1,
        )
        model = _fit_hmm(features, panel.lengths, tolerance)
        filtered, smoothed, _ = _run_forward_backward(model, features)
        states_swapped = model.variances[0, 0] > model.variances[1, 0]
        return {
            "p_turbulent": np.where(states_swapped, 1 - smoothed, smoothed),
            "p_turbulent_live": np.where(states_swapped, 1 - filtered, filtered),
        }

    labelled = apply_kernel_per_bar(
        observations,
        ["log_return", "log_volume"],
        kernel,
        "p_turbulent double, p_turbulent_live double",
    )
    regime = when(col("p_turbulent") > 0.5, "turbulent").otherwise("calm")
    return labelled.select(
        *DAILY_KEY, regime.alias("regime"), "p_turbulent", "p_turbulent_live"
    )


def _fit_hmm(features: np.ndarray, lengths: np.ndarray, tolerance: float) -> _HmmParams:
    """Fit one HMM per ticker, freezing each on convergence so it is independent of the other tickers in the panel."""
    model = _HmmParams(*(np.repeat(param, len(lengths), axis=-1) for param in _PRIOR))
    active = np.arange(len(lengths))
    while len(active):
        current = _HmmParams(*(param[..., active] for param in model))
        updated = _run_em_step(
            current, features[: lengths[active].max(), :, active], lengths[active]
        )
        for param, new_param in zip(model, updated):
            param[..., active] = new_param
        deltas = [
            np.abs(new - old).reshape(-1, len(active))
            for new, old in zip(updated, current)
        ]
        active = active[np.concatenate(deltas).max(axis=0) >= tolerance]
    return model


def _compute_robust_z_scores(values: np.ndarray) -> np.ndarray:
    """Compute clipped z-scores from each ticker's median and median absolute deviation (MAD)."""
    masked = np.ma.masked_invalid(values)
    centred = masked - np.ma.median(masked, axis=0)
    mad = np.ma.median(np.ma.masked_equal(abs(centred), 0), axis=0).filled(1.0)
    return np.clip(
        centred.filled(np.nan) / (1.4826 * mad), -_OUTLIER_LIMIT, _OUTLIER_LIMIT
    )


def _run_forward_backward(
    model: _HmmParams, features: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the filtered, smoothed and pairwise (current and next bar) probabilities of the turbulent state."""
    deviance = (features[:, None] - model.means) ** 2 / model.variances + np.log(
        model.variances
    )
    log_likelihood_ratios = (
        np.nansum(_EVIDENCE_WEIGHTS * (deviance[:, 0] - deviance[:, 1]), axis=1) / 2
    )
    likelihood_ratios = np.exp(np.clip(log_likelihood_ratios, -30, 30))
    p_enter, p_stay = 1 - model.stay[0], model.stay[1]

    predicted = np.empty_like(likelihood_ratios)
    filtered = np.empty_like(likelihood_ratios)
    prior = p_enter / (p_enter + 1 - p_stay)
    for t, ratio in enumerate(likelihood_ratios):
        predicted[t] = prior
        filtered[t] = prior * ratio / (prior * ratio + 1 - prior)
        prior = p_enter + (p_stay - p_enter) * filtered[t]

    given_next_turbulent = filtered[:-1] * p_stay / predicted[1:]
    given_next_calm = filtered[:-1] * (1 - p_stay) / (1 - predicted[1:])
    smoothed = filtered.copy()
    for t in reversed(range(len(filtered) - 1)):
        smoothed[t] = (
            given_next_calm[t]
            + (given_next_turbulent[t] - given_next_calm[t]) * smoothed[t + 1]
        )
    return filtered, smoothed, given_next_turbulent * smoothed[1:]


def _run_em_step(
    model: _HmmParams, features: np.ndarray, lengths: np.ndarray
) -> _HmmParams:
    """Run one expectation-maximisation step and return the updated parameters."""
    _, turbulent, both_turbulent = _run_forward_backward(model, features)
    posteriors = np.stack([1 - turbulent, turbulent], axis=1)
    self_transitions = np.stack(
        [1 - turbulent[:-1] - turbulent[1:] + both_turbulent, both_turbulent], axis=1
    )
    has_next = (np.arange(1, len(features))[:, None] < lengths)[:, None]
    p_stay = ((self_transitions * has_next).sum(0) + _PRIOR_STEPS * _PRIOR.stay) / (
        (posteriors[:-1] * has_next).sum(0) + _PRIOR_STEPS
    )

    weights = posteriors[:, :, None] * ~np.isnan(features)[:, None]
    values = np.nan_to_num(features)[:, None]
    total_weight = weights.sum(0) + _PRIOR_BARS
    means = ((weights * values).sum(0) + _PRIOR_BARS * _PRIOR.means) / total_weight
    variances = (
        (weights * (values - means) ** 2).sum(0) + _PRIOR_BARS * _PRIOR.variances
    ) / total_weight
    return _HmmParams(p_stay, means, variances)
