"""Summary statistics of daily bars, and an exact median for groups of any size."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, count_distinct, least, max_by, when

from candlemill.functions.running import RunningSum
from candlemill.operators.indicators import trend_label
from candlemill.operators.slices import Slices
from candlemill.workspace import checkpoint_dataframe


def _basic_aggregates() -> list[Column]:
    return [
        count("*").alias("bars"),
        avg("close_price").alias("avg_close"),
        F.max("high_price").alias("highest_price"),
        F.min("low_price").alias("lowest_price"),
        avg("volume").alias("avg_volume"),
        F.sum("volume").alias("total_volume"),
    ]


def compute_ticker_statistics(bars: DataFrame) -> DataFrame:
    """Compute the bar count, mean close, highest and lowest price, and mean and total volume per ticker."""
    return bars.groupBy("ticker").agg(*_basic_aggregates())


def compute_market_statistics(bars: DataFrame) -> DataFrame:
    """Compute the basic statistics and distinct ticker count across all bars as a single row."""
    return bars.agg(count_distinct("ticker").alias("tickers"), *_basic_aggregates())


def compute_ticker_summaries(bars_with_indicators: DataFrame) -> DataFrame:
    """Compute each ticker's basic statistics and the indicators of its latest bar in one aggregation."""

    def get_latest(column: str) -> Column:
        return max_by(column, "bar_date")

    return bars_with_indicators.groupBy("ticker").agg(
        avg("close_price").alias("average_close_price"),
        F.max("high_price").alias("highest_price"),
        F.min("low_price").alias("lowest_price"),
        avg("volume").alias("average_trade_volume"),
        F.sum(col("volume").cast("double")).alias("total_trade_volume"),
        get_latest("rsi").alias("rsi"),
        get_latest("bb_middle").alias("bollinger_middle"),
        get_latest("bb_upper").alias("bollinger_upper"),
        get_latest("bb_lower").alias("bollinger_lower"),
        trend_label(get_latest("sma_5"), get_latest("sma_20")).alias("trend"),
        get_latest("momentum").alias("momentum"),
    )


def describe_distribution(
    df: DataFrame, keys: Sequence[str], column: str, rows_per_slice: int | None = None
) -> DataFrame:
    """Compute ``count``, ``mean``, exact ``median`` and ``positive_share`` of a column's non-null values per group.

    Spark's built-in ``median`` collects a whole group in one task. Instead, values are ranked with sliced running
    counts in both directions: a middle value has at least half of the group at or below it and half at or above.
    """
    value, frequency = col(column), col("copies")
    counts_df = checkpoint_dataframe(
        df.where(value.isNotNull())
        .groupBy(*keys, column)
        .agg(count("*").alias("copies"))
    )
    ranked_df = Slices.measure(counts_df, keys, [column], rows_per_slice).running(
        counts_df,
        {
            "at_or_below": RunningSum(frequency),
            "at_or_above": RunningSum(frequency, backward=True),
        },
    )
    group_size = col("at_or_below") + col("at_or_above") - frequency
    is_middle_value = 2 * least("at_or_below", "at_or_above") >= group_size
    return ranked_df.groupBy(*keys).agg(
        F.sum(frequency).alias("count"),
        (F.sum(value * frequency) / F.sum(frequency)).alias("mean"),
        avg(when(is_middle_value, value)).alias("median"),
        (F.sum(when(value > 0, frequency).otherwise(0)) / F.sum(frequency)).alias(
            "positive_share"
        ),
    )
