"""Build indicator index documents, reconcile them against bars, and find those affected by new bars."""

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, concat, isnull, lit, struct, when

from candlemill.functions.times import format_date
from candlemill.operators.indicators import (
    INDICATOR_COLUMNS,
    LOOKBACK_BARS,
    TOLERANCE,
    daily_window,
    with_indicators,
)


def to_documents(bars_with_indicators: DataFrame) -> DataFrame:
    """Convert bars to index documents keyed by ``ticker_date``, formatted as ``<ticker>_<date>``."""
    formatted_date = format_date(col("bar_date"))
    return bars_with_indicators.select(
        concat("ticker", lit("_"), formatted_date).alias("ticker_date"),
        "ticker",
        formatted_date.alias("date"),
        *(
            col(f"{price}_price").alias(price)
            for price in ("open", "high", "low", "close")
        ),
        "volume",
        "dividends",
        "stock_splits",
        *INDICATOR_COLUMNS,
    )


def find_index_mismatches(stored: DataFrame, bars: DataFrame) -> DataFrame:
    """Reconcile the stored index against ``bars`` and return each mismatched document id with a ``finding``.

    The finding is ``missing`` (no document), ``orphan`` (no matching bar), ``old_bar`` (stale bar values) or
    ``old_indicators`` (the bar matches, but its indicators are stale because an earlier bar changed).
    """
    expected = to_documents(with_indicators(bars))
    column_types = dict(expected.dtypes)

    def column_differs(name: str) -> Column:
        old, new = col("old")[name], col("new")[name]
        if column_types[name] != "double":
            return ~old.eqNullSafe(new)
        return (old.isNull() != new.isNull()) | (
            F.abs(old - new) > TOLERANCE * (1 + F.abs(new))
        )

    bar_columns = [name for name in expected.columns if name not in INDICATOR_COLUMNS]
    finding = (
        when(isnull("old"), "missing")
        .when(isnull("new"), "orphan")
        .when(reduce(or_, map(column_differs, bar_columns)), "old_bar")
        .when(reduce(or_, map(column_differs, INDICATOR_COLUMNS)), "old_indicators")
    )
    joined = stored.select("ticker_date", struct("*").alias("old")).join(
        expected.select("ticker_date", struct("*").alias("new")), "ticker_date", "full"
    )
    return joined.select("ticker_date", finding.alias("finding")).where(
        col("finding").isNotNull()
    )


def build_affected_documents(bars: DataFrame, is_new: Column) -> DataFrame:
    """Build documents for new bars and for bars whose lookback window contains a new bar.

    Indicators are computed only within ``LOOKBACK_BARS`` rows of a new bar. Other rows may be omitted from ``bars``.
    """
    follows_new = bool_or(is_new).over(daily_window().rowsBetween(-LOOKBACK_BARS, 0))
    precedes_new = bool_or(is_new).over(daily_window().rowsBetween(0, LOOKBACK_BARS))
    flagged = bars.withColumns(
        {"follows_new": follows_new, "precedes_new": precedes_new}
    )
    return to_documents(
        with_indicators(flagged.where("follows_new or precedes_new")).where(
            "follows_new"
        )
    )
