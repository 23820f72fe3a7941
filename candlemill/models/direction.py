"""Market-wide logistic regression that predicts whether a ticker's next close is higher."""

from datetime import date

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, col, exp, lead, lit, row_number

from candlemill.functions.numbers import clip, percent_change
from candlemill.operators.indicators import (
    LONG_BARS,
    MOMENTUM_BARS,
    SHORT_BARS,
    daily_window,
    lag_close,
    rolling_mean_close,
)
from candlemill.schemas import DAILY_KEY
from candlemill.workspace import checkpoint_dataframe

FEATURES = ("return_pct", "momentum_pct", "trend_pct")
FEATURE_LIMIT = 10.0


def build_direction_examples(priced_bars: DataFrame) -> DataFrame:
    """Build features, ``next_date`` and the ``went_up`` label for bars with a full lookback window and a next bar."""
    window = daily_window()
    close = col("close_price")
    bars = priced_bars.withColumns(
        {
            "number": row_number().over(window),
            "next_date": lead("bar_date").over(window),
            "went_up": lead(close).over(window) > close,
            "return_pct": percent_change(close, lag_close()),
            "momentum_pct": percent_change(close, lag_close(MOMENTUM_BARS)),
            "trend_pct": percent_change(
                rolling_mean_close(SHORT_BARS), rolling_mean_close(LONG_BARS)
            ),
        }
    )
    examples = bars.where((col("number") >= LONG_BARS) & col("next_date").isNotNull())
    features = (clip(col(name), FEATURE_LIMIT).alias(name) for name in FEATURES)
    return examples.select(*DAILY_KEY, "next_date", "went_up", *features)


def predict_direction(
    priced_bars: DataFrame, test_from: date, l2_penalty: float = 0.001
) -> DataFrame:
    """Train on the examples whose label was known before ``test_from`` and predict ``p_up`` for the rest.

    Training minimises the mean log loss plus ``l2_penalty`` times the sum of squared weights. Returns an empty
    DataFrame unless the training set contains both classes.
    """
    examples = checkpoint_dataframe(build_direction_examples(priced_bars))
    train_df = examples.where(col("next_date") < test_from)
    test_df = examples.where(col("next_date") >= test_from)
    if train_df.select("went_up").distinct().count() < 2:
        return test_df.select(
            *DAILY_KEY, "went_up", lit(None).cast("double").alias("p_up")
        ).limit(0)

    labelled_df = train_df.select(
        array_to_vector(array(*FEATURES)).alias("features"),
        col("went_up").cast("double").alias("label"),
    )
    model = LogisticRegression(regParam=2 * l2_penalty, standardization=False).fit(
        labelled_df
    )
    margin = model.intercept + sum(
        float(weight) * col(name) for name, weight in zip(FEATURES, model.coefficients)
    )
    return test_df.select(*DAILY_KEY, "went_up", (1 / (1 + exp(-margin))).alias("p_up"))
