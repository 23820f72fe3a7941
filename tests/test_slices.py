"""Tests that sliced windows match unsliced windows and distribute hot keys across tasks."""

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, when
from pytest import approx

from candlemill.functions.running import RunningSum
from candlemill.operators.indicators import intraday_indicators
from candlemill.operators.revisions import revision_history
from candlemill.operators.slices import Slices
from candlemill.operators.trades import (
    running_vwap,
    trades_with_last_bar,
    trailing_time_bands,
)
from candlemill.plans import intraday_sql, quality_sql
from candlemill.sources.tables import read_table
from tests.building import (
    collect_column,
    moment,
    table,
    make_trade_ticks,
    collect_sorted_tuples,
)
from tests.comparing import assert_same_rows, run_sql

SLICED_OPERATORS = [
    (running_vwap, ["trade_ticks"], intraday_sql.RUNNING_VWAP),
    (trailing_time_bands, ["trade_ticks"], intraday_sql.TRAILING_TIME_BANDS),
    (
        trades_with_last_bar,
        ["trade_ticks", "minute_polls"],
        intraday_sql.TRADES_ASOF_MINUTE_BAR,
    ),
    (intraday_indicators, ["minute_polls"], intraday_sql.INTRADAY_INDICATORS),
    (revision_history, ["daily_bars"], quality_sql.BAR_REVISION_HISTORY),
]


@pytest.mark.parametrize("rows_per_slice", [1, 7])
@pytest.mark.parametrize(
    ("operator", "tables", "sql"),
    SLICED_OPERATORS,
    ids=[case[0].__name__ for case in SLICED_OPERATORS],
)
def test_operators_match_reference_sql_with_small_slices(
    spark, awkward_market, operator, tables, sql, rows_per_slice
):
    input_dfs = (read_table(spark, awkward_market, name) for name in tables)
    assert_same_rows(
        operator(*input_dfs, rows_per_slice=rows_per_slice),
        run_sql(sql, awkward_market),
    )


def test_hot_key_is_split_evenly_despite_identical_timestamps(spark):
    key = when(col("id") < 30_000, -1).otherwise(col("id") % 500)
    df = spark.range(90_000).select("id", key.alias("key"), lit(0).alias("at"))
    slices = Slices.measure(df, ["key"], ["at", "id"], rows_per_slice=2_000)
    assert collect_sorted_tuples(
        slices.numbered(df).where("last_slice > 0").select("key").distinct()
    ) == [(-1,)]
    assert (
        slices.numbered(df)
        .groupBy("key", "slice")
        .count()
        .agg(F.max("count"))
        .first()[0]
        < 4_000
    )


def test_tied_rows_share_running_totals_and_are_distributed_across_tasks(spark):
    event_time = when(col("id") % 3 == 0, 4_000).otherwise(col("id") - col("id") % 5)
    df = spark.range(9_000).select("id", lit("A").alias("key"), event_time.alias("at"))
    running_sums = {
        "so_far": RunningSum(col("id")),
        "rest": RunningSum(col("id"), backward=True),
    }
    slices = Slices.measure(df, ["key"], ["at"], rows_per_slice=300)

    assert_same_rows(
        slices.running(df, running_sums),
        Slices(["key"], ["at"]).running(df, running_sums),
    )
    non_boundary_counts_df = (
        slices.numbered(df).where("not on_cut").groupBy("slice").count()
    )
    assert non_boundary_counts_df.agg(F.max("count")).first()[0] < 900


def test_windows_handle_short_or_empty_slices_after_filtering(spark):
    source_df = spark.range(400).withColumn("key", lit("A"))
    filtered_df = source_df.where("id < 30 or id in (100, 170, 171, 260) or id > 380")
    slices = Slices.measure(source_df, ["key"], ["id"], rows_per_slice=10)
    unsliced_window = Window.partitionBy("key").orderBy("id")

    def with_rolling_sum(df, window):
        return df.withColumn("recent", F.sum("id").over(window.rowsBetween(-6, 0)))

    rolling_df = slices.looking_back(filtered_df, 6, with_rolling_sum)
    assert collect_sorted_tuples(rolling_df, "id", "recent") == collect_sorted_tuples(
        with_rolling_sum(filtered_df, unsliced_window), "id", "recent"
    )
    reverse_sum_df = slices.running(
        filtered_df, {"rest": RunningSum(col("id"), backward=True)}
    )
    following_window = unsliced_window.rowsBetween(0, Window.unboundedFollowing)
    assert_same_rows(
        reverse_sum_df,
        filtered_df.withColumn("rest", F.sum("id").over(following_window)),
    )


def test_trailing_window_excludes_start_and_includes_end_timestamp(spark):
    trades_df = make_trade_ticks(
        spark,
        (1, 0, 10, 1),
        (2, 1199.999999, 20, 1),
        (3, 1200, 30, 1),
        (4, 1200, 40, 1),
        (4, 1200, 40, 1),
    )
    bands_df = trailing_time_bands(trades_df)
    assert collect_column(bands_df, "window_trades", "trade_id") == [1, 2, 3, 3]
    assert collect_column(bands_df, "bb_upper", "trade_id") == [
        None,
        approx(15 + 2 * 50**0.5),
        approx(50),
        approx(50),
    ]


@pytest.mark.parametrize("rows_per_slice", [None, 4])
def test_outlier_price_causes_no_precision_loss_after_leaving_window(
    spark, rows_per_slice
):
    trades_df = make_trade_ticks(
        spark, (0, 0, 1e12, 1), *((i, 60 * (i // 2), 0.1, 1) for i in range(2, 120))
    )
    later_bands_df = trailing_time_bands(
        trades_df, rows_per_slice=rows_per_slice
    ).where("trade_id >= 40")
    assert set(
        collect_sorted_tuples(later_bands_df, "bb_lower", "bb_middle", "bb_upper")
    ) == {(0.1, 0.1, 0.1)}


def test_asof_join_matches_trades_at_or_after_bar_end(spark):
    bars = [
        {
            "record_id": 9 + n,
            "ticker": "A",
            "bar_start": moment(60 * n),
            "close_price": close,
        }
        for n, close in enumerate([10, 0])
    ]
    trades_df = make_trade_ticks(
        spark, (1, 59.999999, 11, 1), (2, 60, 11, 1), (3, 90_000, 12, 1)
    )
    joined_df = trades_with_last_bar(trades_df, table(spark, "minute_polls", bars))
    assert collect_column(joined_df, "gap_pct", "trade_id") == [None, 10, 20]
