"""Per-ticker AR(1) models of daily returns, fitted in closed form."""

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    avg,
    col,
    count_if,
    covar_pop,
    first,
    lag,
    max_by,
    sqrt,
    try_divide,
    var_pop,
    when,
)

from candlemill.operators.indicators import daily_window
from candlemill.operators.market import returns


def fit_autoregressions(
    priced_bars: DataFrame, test_from: date, min_pairs: int = 20
) -> DataFrame:
    """Fit an AR(1) model per ticker on bars before ``test_from``, evaluate on the rest, and forecast the next return.

    Tickers with fewer than ``min_pairs`` training pairs, or with constant training returns, are excluded.
    """
    x = col("previous_return")
    y = col("daily_return")
    is_training = col("bar_date") < test_from
    pairs = (
        returns(priced_bars)
        .withColumn("previous_return", lag(y).over(daily_window()))
        .where(x.isNotNull())
    )

    window = Window.partitionBy("ticker")
    train_x = when(is_training, x)
    train_y = when(is_training, y)
    fitted = pairs.withColumns(
        {
            "slope": try_divide(
                covar_pop(train_x, train_y).over(window), var_pop(train_x).over(window)
            ),
            "mean_x": avg(train_x).over(window),
            "mean_y": avg(train_y).over(window),
        }
    ).withColumn("intercept", col("mean_y") - col("slope") * col("mean_x"))

    def forecast(latest_return):
        return col("intercept") + col("slope") * latest_return

    models = fitted.groupBy("ticker").agg(
        count_if(is_training).alias("train_pairs"),
        count_if(~is_training).alias("test_pairs"),
        first("intercept").alias("intercept"),
        first("slope").alias("slope"),
        sqrt(avg(when(~is_training, (y - forecast(x)) ** 2))).alias("test_rmse"),
        max_by(forecast(y), "bar_date").alias("next_return"),
    )
    return models.where((col("train_pairs") >= min_pairs) & col("slope").isNotNull())
