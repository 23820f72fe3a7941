"""Per-ticker GARCH(1,1) models (Bollerslev, 1986), with the long-run variance fixed at the mean squared return."""

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import count

from candlemill.operators.histories import Panel, apply_kernel_per_ticker
from candlemill.operators.market import returns

MAX_PERSISTENCE = 0.99

_GRID_STEP = 0.05
_REFINEMENTS = 6
_GRID_OFFSETS = np.array(
    [(alpha, beta) for alpha in (0, -1, 1) for beta in (0, -1, 1)]
).T[:, :, None]


def forecast_volatility(priced_bars: DataFrame, min_returns: int = 50) -> DataFrame:
    """Return each ticker's fitted ``alpha`` and ``beta``, their ``loss``, and the next bar's volatility in percent.

    The loss is the mean of ``ln(v) + r^2 / v`` over all returns ``r`` and their conditional variances ``v``. It can
    have several local minima, so a coarse grid search over the feasible region is followed by local refinement.
    """
    window = Window.partitionBy("ticker")
    can_fit = (count("*").over(window) >= min_returns) & (
        F.max(F.abs("daily_return")).over(window) > 0
    )
    schema = "observations bigint, base_variance double, alpha double, beta double, loss double, next_volatility double"
    eligible_returns = (
        returns(priced_bars).withColumn("can_fit", can_fit).where("can_fit")
    )
    return apply_kernel_per_ticker(
        eligible_returns, ["daily_return"], _fit_garch, schema
    )


def _fit_garch(panel: Panel) -> dict[str, np.ndarray]:
    squared_returns = np.nan_to_num(panel["daily_return"] ** 2)
    base_variance = squared_returns.sum(axis=0) / panel.lengths
    ticker_indices = np.arange(len(base_variance))

    steps = np.arange(0, MAX_PERSISTENCE, _GRID_STEP)
    grid = np.array(
        [
            (alpha, beta)
            for alpha in steps
            for beta in steps
            if alpha + beta <= MAX_PERSISTENCE
        ]
    )
    candidates = np.repeat(grid.T[:, :, None], len(base_variance), axis=2)
    for refinement in range(1, _REFINEMENTS + 2):
        losses, next_variances = _evaluate_garch(
            *candidates, squared_returns, base_variance, panel.lengths
        )
        best_indices = losses.argmin(axis=0)
        best_params = candidates[:, best_indices, ticker_indices]
        neighbours = np.maximum(
            best_params[:, None] + _GRID_OFFSETS * _GRID_STEP / 2**refinement, 0
        )
        candidates = np.where(
            neighbours.sum(axis=0) <= MAX_PERSISTENCE, neighbours, best_params[:, None]
        )
    return {
        "observations": panel.lengths,
        "base_variance": base_variance,
        "alpha": best_params[0],
        "beta": best_params[1],
        "loss": losses[best_indices, ticker_indices],
        "next_volatility": np.sqrt(next_variances[best_indices, ticker_indices]),
    }


def _evaluate_garch(
    alpha: np.ndarray,
    beta: np.ndarray,
    squared_returns: np.ndarray,
    base_variance: np.ndarray,
    lengths: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the loss and the one-step-ahead variance for parameters of shape (candidates, tickers)."""
    omega = (1 - alpha - beta) * base_variance
    variance = np.broadcast_to(base_variance, alpha.shape)
    total_loss = np.zeros(alpha.shape)
    for t, squared_return in enumerate(squared_returns):
        is_active = t < lengths
        total_loss += (np.log(variance) + squared_return / variance) * is_active
        variance = np.where(
            is_active, omega + alpha * squared_return + beta * variance, variance
        )
    return total_loss / lengths, variance
