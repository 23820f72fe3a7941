"""Clustering of tickers into peer groups by price level, trading volume and mean absolute daily return."""

from concurrent.futures import ThreadPoolExecutor

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    greatest,
    lit,
    log,
    log1p,
    stddev_pop,
    when,
)

from candlemill.functions.numbers import clip, has_multiple_values
from candlemill.operators.market import with_percent_returns
from candlemill.workspace import checkpoint_dataframe

FEATURES = ("price", "volume", "move")

# Effectively unlimited: each k-means iteration lowers the cost, so convergence is guaranteed.
_MAX_ITERATIONS = 2**31 - 1


def build_ticker_profiles(
    priced_bars: DataFrame, min_bars: int = 20, clip_limit: float = 10.0
) -> DataFrame:
    """Compute cross-sectional z-scores (``z_*``) of log mean close, log mean volume and mean absolute return."""
    ticker_stats = (
        with_percent_returns(priced_bars)
        .groupBy("ticker")
        .agg(
            count("*").alias("bars"),
            log(avg("close_price")).alias("price"),
            log1p(avg(greatest("volume", lit(0)))).alias("volume"),
            avg(F.abs(clip(col("daily_return"), clip_limit))).alias("move"),
        )
    )
    profiles = checkpoint_dataframe(ticker_stats.where(col("bars") >= min_bars))
    mean_and_stddev = (
        array(avg(name), when(has_multiple_values(name), stddev_pop(name)))
        for name in FEATURES
    )
    feature_stats = profiles.agg(*mean_and_stddev).first()
    z_scores = (
        ((col(name) - mean) / stddev if stddev else lit(0.0)).alias(f"z_{name}")
        for name, (mean, stddev) in zip(FEATURES, feature_stats)
    )
    return profiles.select("ticker", *z_scores)


def cluster_profiles(
    profiles: DataFrame, num_clusters: int = 5, num_restarts: int = 3
) -> DataFrame:
    """Add a k-means ``cluster_id``, using the best of several parallel restarts to avoid poor local minima."""
    if profiles.isEmpty():
        return profiles.withColumn("cluster_id", lit(0))
    points = profiles.withColumn(
        "features", array_to_vector(array(*(f"z_{name}" for name in FEATURES)))
    )

    def fit(seed: int) -> KMeansModel:
        return KMeans(
            k=num_clusters,
            seed=seed,
            maxIter=_MAX_ITERATIONS,
            predictionCol="cluster_id",
        ).fit(points)

    def selection_key(model: KMeansModel) -> tuple[int, float]:
        return (
            -sum(size > 0 for size in model.summary.clusterSizes),
            model.summary.trainingCost,
        )

    with ThreadPoolExecutor(num_restarts) as pool:
        best_model = min(pool.map(fit, range(num_restarts)), key=selection_key)
    return best_model.transform(points).drop("features")
