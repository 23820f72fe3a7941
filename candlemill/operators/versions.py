"""Deduplicate raw feeds containing duplicates and revisions to one row per bar or trade.

Map-side aggregation removes duplicates before the shuffle, so a bar costs one row per scan task no matter how often
it was fetched. A deduplicated daily history has at most one row per calendar day, so daily operators can safely use
one window partition per ticker.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, max_by, struct
from pyspark.sql.types import NumericType

from candlemill.functions.numbers import finite_or_null, is_positive
from candlemill.schemas import DAILY_KEY, MINUTE_KEY

TRADE_COLUMNS = ("trade_id", "ticker", "traded_at", "price", "shares")
TRADE_ORDER = ("traded_at", "trade_id")


def with_finite_numbers(df: DataFrame) -> DataFrame:
    """Replace NaN and infinity with null in every double column."""
    return df.withColumns(
        {
            name: finite_or_null(col(name))
            for name, dtype in df.dtypes
            if dtype == "double"
        }
    )


def drop_null_keys(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Drop rows with a null in any key column."""
    for key in keys:
        rows = rows.where(col(key).isNotNull())
    return rows


def filter_by_ticker(rows: DataFrame, ticker: str | None) -> DataFrame:
    """Filter to an exact ticker match, or return all rows if ``ticker`` is None."""
    return rows if ticker is None else rows.where(col("ticker") == ticker)


def latest_versions(
    rows: DataFrame, keys: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Return the latest row per key according to ``order``. Rows that tie must be exact duplicates.

    With a single numeric order column, a separate ``max_by`` per column keeps the aggregation buffer flat, so Spark
    can use hash instead of sort aggregation and prune unused columns. Any other ordering requires a struct comparison
    anyway, and then one comparison per row is cheaper than one per column.
    """
    value_cols = [name for name in rows.columns if name not in (*keys, *order)]
    grouped = rows.groupBy(*keys)
    if len(order) == 1 and isinstance(rows.schema[order[0]].dataType, NumericType):
        return grouped.agg(
            *(max_by(name, order[0]).alias(name) for name in (*order, *value_cols))
        )
    return grouped.agg(F.max(struct(*order, *value_cols)).alias("latest")).select(
        *keys, "latest.*"
    )


def daily_bars(records: DataFrame, order: Sequence[str] = ("record_id",)) -> DataFrame:
    """Return the latest bar version per ticker and day, replacing non-finite numbers with null."""
    return with_finite_numbers(
        latest_versions(drop_null_keys(records, DAILY_KEY), DAILY_KEY, order)
    )


def get_priced_bars(records: DataFrame) -> DataFrame:
    """Return the daily bars whose latest version has a positive close, as required to compute returns."""
    return daily_bars(records).where(col("close_price") > 0)


def minute_bars(polls: DataFrame) -> DataFrame:
    """Return the latest bar version per ticker and minute, replacing non-finite numbers with null."""
    return with_finite_numbers(
        latest_versions(drop_null_keys(polls, MINUTE_KEY), MINUTE_KEY, ["record_id"])
    )


def filter_valid_ticks(ticks: DataFrame, *extra_cols: str) -> DataFrame:
    """Keep ticks with a ticker, a timestamp, a positive price and a positive size. Duplicates are not removed."""
    is_valid = is_positive(col("price")) & (col("shares") > 0)
    return (
        drop_null_keys(ticks, ["ticker", "traded_at"])
        .where(is_valid)
        .select(*TRADE_COLUMNS, *extra_cols)
    )


def trades(ticks: DataFrame) -> DataFrame:
    """Return deduplicated valid trades. Ticks with the same ``trade_id`` are assumed to be exact duplicates."""
    return filter_valid_ticks(ticks).distinct()
