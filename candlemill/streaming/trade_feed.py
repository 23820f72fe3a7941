"""Live views of the trade feed.

Trades can be redelivered or arrive late at any time. Both views therefore append their input to a journal, and each
batch looks up the minutes it covers there. This deduplicates both redelivered trades and replayed batches.
"""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    explode,
    isnotnull,
    lead,
    lit,
    struct,
    when,
)

from candlemill.functions.times import floor_minutes
from candlemill.operators.candles import build_minute_candles
from candlemill.operators.indicators import (
    breakout_side,
    daily_window,
    with_bollinger_bands,
)
from candlemill.operators.lookups import look_up
from candlemill.operators.versions import TRADE_ORDER, filter_valid_ticks
from candlemill.schemas import CANDLE_SCHEMA, MINUTE_KEY
from candlemill.sources.stored_tables import Layout
from candlemill.streaming.views import LiveView
from candlemill.workspace import cached

_TRADE_SCHEMA = "trade_id bigint, ticker string, traded_at timestamp_ntz, price double, shares bigint"


class MinuteBars(LiveView):
    """Live view with one candle per ticker and minute."""

    feed = "trade_ticks"

    def __init__(self, spark: SparkSession, folder: str) -> None:
        super().__init__(spark, folder)
        minute_layout = Layout.by_minute("bar_start")
        self.journal = self._table(
            "trades", f"{_TRADE_SCHEMA}, bar_start timestamp_ntz", [], minute_layout
        )
        schema = (
            f"ticker string, bar_start timestamp_ntz, {CANDLE_SCHEMA}, trades bigint"
        )
        self.table = self._table("bars", schema, MINUTE_KEY, minute_layout)

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        return filter_valid_ticks(stream_df).withColumn(
            "bar_start", floor_minutes(col("traded_at"))
        )

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        existing_df = self.journal.matching(batch_df, MINUTE_KEY)
        self.table.upsert(build_minute_candles(existing_df.unionByName(batch_df)))
        self.journal.upsert(batch_df)


class BandAlerts(LiveView):
    """Alerts for trades that breach the previous daily bar's Bollinger bands, one per ticker, day and side."""

    feed = "trade_ticks"

    KEY = ["ticker", "trade_date", "side"]

    _BANDS_SCHEMA = (
        "ticker string, bar_date date, next_date date, bb_upper double, bb_lower double"
    )

    def __init__(self, spark: SparkSession, folder: str) -> None:
        super().__init__(spark, folder)
        journal_schema = "trade_id bigint, traded_at timestamp_ntz, batch_id bigint"
        self.journal = self._table(
            "breaches", journal_schema, [], Layout.by_minute("traded_at")
        )
        schema = (
            "ticker string, trade_date date, side string, band double, breaches bigint, first_trade_id bigint, "
            "first_price double, first_traded_at timestamp_ntz, batch_id bigint"
        )
        self.table = self._table(
            "alerts", schema, self.KEY, Layout.by_ticker("trade_date", "day")
        )

    def read(self) -> DataFrame:
        return self.table.read().drop("first_traded_at", "batch_id")

    def set_daily_bars(self, priced_bars_df: DataFrame) -> None:
        """Write the bands that trades are checked against. Call after each daily load, while the view is stopped."""
        bands_df = with_bollinger_bands(priced_bars_df).withColumn(
            "next_date", lead("bar_date").over(daily_window())
        )
        valid_df = bands_df.where(isnotnull("bb_std")).select(
            "ticker", "bar_date", "next_date", "bb_upper", "bb_lower"
        )
        # Sort by next_date so Parquet statistics let a batch skip bands that expired before its trades.
        valid_df.sortWithinPartitions("next_date").write.parquet(
            f"{self.folder}/bands", mode="overwrite"
        )

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        return filter_valid_ticks(stream_df).withColumn(
            "trade_date", col("traded_at").cast("date")
        )

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        """Upsert alerts for previously unseen breaches. Alerts store their last batch ID, so replays are idempotent."""
        partitions = self.journal.places_of(batch_df)
        if not partitions.periods:
            return
        batch_id_col = lit(batch_id).cast("bigint")
        breaches_df = self.breaches_among(
            batch_df, list(map(date.fromisoformat, partitions.periods))
        )
        processed_df = self.journal.read(partitions).where(col("batch_id") < batch_id)
        with cached(
            breaches_df.distinct().join(processed_df, "trade_id", "left_anti")
        ) as new_breaches_df:
            first_trade_cols = (
                col(name).alias(f"first_{name}") for name in (*TRADE_ORDER, "price")
            )
            updates_df = new_breaches_df.select(
                *self.KEY, "band", lit(1).alias("breaches"), *first_trade_cols
            )
            combined_df = self.table.matching(updates_df, self.KEY).unionByName(
                updates_df, allowMissingColumns=True
            )
            alerts_df = combined_df.groupBy(*self.KEY).agg(
                F.sum("breaches").alias("breaches"),
                F.min(
                    struct("first_traded_at", "first_trade_id", "first_price", "band")
                ).alias("first"),
                bool_or(col("batch_id").eqNullSafe(batch_id_col)).alias("is_done"),
            )
            self.table.upsert(
                alerts_df.where("NOT is_done").select(
                    "*", "first.*", batch_id_col.alias("batch_id")
                )
            )
            self.journal.upsert(new_breaches_df.withColumn("batch_id", batch_id_col))

    def breaches_among(self, trades_df: DataFrame, dates: list[date]) -> DataFrame:
        """Return the prepared trades on ``dates`` that breach a band, adding the band's ``side`` and value."""
        upper = col("bb_upper")
        lower = col("bb_lower")
        side = col("side")
        joined_df = look_up(trades_df, self._bands_on(dates), ["ticker", "trade_date"])
        breaches_df = joined_df.withColumn(
            "side", breakout_side(col("price"), upper, lower)
        ).where(side.isNotNull())
        return breaches_df.withColumn(
            "band", when(side == "upper", upper).otherwise(lower)
        )

    def _bands_on(self, dates: list[date]) -> DataFrame:
        """Expand each ticker's bands over the batch's few dates, turning the as-of lookup into an equi-join."""
        next_date = col("next_date")
        bands_df = self.spark.read.schema(self._BANDS_SCHEMA).parquet(
            f"{self.folder}/bands"
        )
        unexpired_df = bands_df.where(next_date.isNull() | (next_date >= min(dates)))
        effective_dates = F.filter(
            lit(dates), lambda d: (d > col("bar_date")) & (d <= coalesce(next_date, d))
        )
        return unexpired_df.select(
            "ticker",
            explode(effective_dates).alias("trade_date"),
            "bb_upper",
            "bb_lower",
        )
