"""Approximate aggregations using mergeable sketches. Each task shuffles a few KB per group, regardless of row count."""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrays_zip,
    call_function,
    col,
    count,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    lit,
    percentile_approx,
    trunc,
    xxhash64,
)

from candlemill.functions.times import format_date, format_month
from candlemill.operators.market import returns
from candlemill.operators.versions import drop_null_keys
from candlemill.schemas import MINUTE_KEY

# 2**14 HyperLogLog registers give a standard error of 0.8 percent.
_HLL_BITS = 14


def estimate_monthly_return_quantiles(
    priced_bars: DataFrame,
    percentiles: Sequence[int] = (1, 5, 25, 50, 75, 95, 99),
    rank_error: float = 0.0002,
) -> DataFrame:
    """Estimate market-wide daily return quantiles per month, with a relative rank error of at most ``rank_error``."""
    quantiles = percentile_approx(
        "daily_return", [p / 100 for p in percentiles], math.ceil(1 / rank_error)
    )
    by_month = returns(priced_bars).groupBy(
        trunc("bar_date", "month").alias("month_start")
    )
    monthly_stats = by_month.agg(
        count("*").alias("observations"), quantiles.alias("return_quantile")
    )
    pairs = arrays_zip(lit(list(percentiles)).alias("percent"), "return_quantile")
    exploded = monthly_stats.select("month_start", "observations", inline(pairs))
    return exploded.select("month_start", "percent", "observations", "return_quantile")


def estimate_distinct_bars(polls: DataFrame) -> DataFrame:
    """Count received rows and estimate distinct tickers and minute bars per day, per month and overall (``all``).

    HyperLogLog sketches are built once at daily granularity, then merged for the longer periods.
    """
    day = col("day")
    by_day = drop_null_keys(polls, MINUTE_KEY).groupBy(
        col("bar_start").cast("date").alias("day")
    )
    sketches = by_day.agg(
        count("*").alias("received"),
        hll_sketch_agg(xxhash64("ticker"), _HLL_BITS).alias("tickers"),
        hll_sketch_agg(xxhash64(*MINUTE_KEY), _HLL_BITS).alias("bars"),
    )
    periods = sketches.withColumn(
        "period_label", explode(array(format_date(day), format_month(day), lit("all")))
    )
    return periods.groupBy("period_label").agg(
        F.sum("received").alias("rows_received"),
        hll_sketch_estimate(hll_union_agg("tickers")).alias("tickers_estimate"),
        hll_sketch_estimate(hll_union_agg("bars")).alias("bars_estimate"),
    )


def estimate_frequent_tickers(ticks: DataFrame, min_share: float = 0.01) -> DataFrame:
    """Estimate which tickers have at least ``min_share`` of a day's rows, including invalid and duplicate rows.

    A frequent-items sketch with 32 / ``min_share`` counters has an error below 25% of the threshold. Filtering at 75%
    of the threshold therefore gives no false negatives, and no false positives below half the threshold.
    """
    top_k = math.ceil(2 / min_share)
    num_counters = math.ceil(32 / min_share)
    by_day = drop_null_keys(ticks, ["ticker"]).groupBy(
        col("received_at").cast("date").alias("received_date")
    )
    daily_stats = by_day.agg(
        count("*").alias("day_rows"),
        call_function(
            "approx_top_k", col("ticker"), lit(top_k), lit(num_counters)
        ).alias("leaders"),
    )
    top_tickers = daily_stats.select(
        "received_date", "day_rows", inline("leaders").alias("ticker", "rows_estimate")
    )
    frequent_tickers = top_tickers.where(
        col("rows_estimate") >= 0.75 * min_share * col("day_rows")
    )
    return frequent_tickers.select(
        "received_date", "ticker", "day_rows", "rows_estimate"
    )
