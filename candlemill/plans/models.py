"""Queries that fit models to the daily bars or search them for similar tickers."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from candlemill.models import (
    anomalies,
    autoregression,
    direction,
    factors,
    peer_groups,
    regimes,
    volatility,
)
from candlemill.operators import chart_shapes, comovement
from candlemill.plans.defaults import CUTOFF_DAY
from candlemill.plans.inputs import read_daily_bars, read_priced_bars


def comovement_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group tickers into connected components by the similarity of their returns."""
    return comovement.find_comovement_groups(read_priced_bars(spark, data_dir))


def approx_comoving_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find ticker pairs with highly similar returns without an all-pairs comparison. A few pairs may be missed."""
    return comovement.find_comoving_pairs(read_priced_bars(spark, data_dir))


def approx_similar_charts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each ticker's five approximate nearest neighbours by the shape of its latest 20-bar chart."""
    return chart_shapes.find_nearest_shapes(
        chart_shapes.compute_chart_shapes(read_priced_bars(spark, data_dir))
    )


def next_day_direction(
    spark: SparkSession, data_dir: str, test_from: date = CUTOFF_DAY
) -> DataFrame:
    """Train on bars before ``test_from`` and predict the probability of a higher next close for each test bar."""
    return direction.predict_direction(read_priced_bars(spark, data_dir), test_from)


def return_autoregression(
    spark: SparkSession, data_dir: str, test_from: date = CUTOFF_DAY
) -> DataFrame:
    """Fit an AR(1) model per ticker and report its next-return forecast and test RMSE."""
    return autoregression.fit_autoregressions(
        read_priced_bars(spark, data_dir), test_from
    )


def volatility_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a GARCH(1,1) model per ticker and forecast the next bar's volatility."""
    return volatility.forecast_volatility(read_priced_bars(spark, data_dir))


def ticker_profile_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster tickers into five peer groups by price level, trading volume and typical daily move."""
    return peer_groups.cluster_profiles(
        peer_groups.build_ticker_profiles(read_priced_bars(spark, data_dir))
    )


def return_factors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the top three common factors in daily returns and each ticker's exposure to them."""
    return factors.compute_return_factors(read_priced_bars(spark, data_dir))


def market_regimes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label each bar as calm or turbulent using a hidden Markov model of its ticker's returns and volumes."""
    return regimes.label_regimes(read_daily_bars(spark, data_dir))


def bar_anomaly_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute an anomaly score per bar to detect bad prints and unrecorded splits that fixed rules miss."""
    return anomalies.score_bars(read_daily_bars(spark, data_dir))
