"""Stock split and dividend adjustments for price histories."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, desc, lit, log, product, try_divide

from candlemill.functions.numbers import positive_or_default
from candlemill.operators.indicators import daily_window, lag_close
from candlemill.schemas import DAILY_KEY, PRICE_COLUMNS


def split_ratio() -> Column:
    """Return the split ratio (new shares per old share) effective on this bar, or 1 if there is no split."""
    return positive_or_default(col("stock_splits"), 1.0)


def log_cumulative_split_factor() -> Column:
    """Return the log of the cumulative split factor through this bar. Add it to a log price to adjust for splits."""
    return F.sum(log(split_ratio())).over(
        daily_window().rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )


def adjust_for_splits(bars: DataFrame) -> DataFrame:
    """Back-adjust prices and volumes to each ticker's last bar. ``split_factor`` is the product of later splits."""
    later_bars = (
        Window.partitionBy("ticker")
        .orderBy(desc("bar_date"))
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    factor = col("split_factor")
    return bars.withColumn(
        "split_factor", coalesce(product(split_ratio()).over(later_bars), lit(1.0))
    ).select(
        *DAILY_KEY,
        factor,
        *(
            try_divide(name, factor).alias(f"adj_{name.removesuffix('_price')}")
            for name in PRICE_COLUMNS
        ),
        (col("volume") * factor).alias("adj_volume"),
    )


def compute_return_indexes(priced_bars: DataFrame, base: float = 100.0) -> DataFrame:
    """Compute price and total return (dividends reinvested) indexes, set to ``base`` at each ticker's first close."""
    cumulative_window = daily_window().rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )

    def build_index(end_value: Column) -> Column:
        gross_return = coalesce(split_ratio() * end_value / col("prev_close"), lit(1.0))
        return base * product(gross_return).over(cumulative_window)

    close = col("close_price")
    return priced_bars.withColumn("prev_close", lag_close()).select(
        *DAILY_KEY,
        build_index(close).alias("price_index"),
        build_index(close + positive_or_default(col("dividends"), 0.0)).alias(
            "total_index"
        ),
    )
