"""Queries that validate, merge and audit the fetched data."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, explode

from candlemill.jobs.bar_table import bar_table, load_fetches, with_merge_outcome
from candlemill.jobs.quarantine import quarantine_daily_bars, read_quarantined_bars
from candlemill.operators import pages, quality
from candlemill.operators.candles import build_minute_candles
from candlemill.operators.messages import parse_bar_messages
from candlemill.operators.revisions import revision_history
from candlemill.operators.symbols import build_symbol_catalogue
from candlemill.plans.defaults import CUTOFF_DAY
from candlemill.plans.inputs import read_daily_bars, read_minute_bars, split_at_date
from candlemill.schemas import DAILY_KEY
from candlemill.sources.spreading import repartition_if_few_splits
from candlemill.sources.tables import read_table
from candlemill.workspace import new_run_folder


def validate_daily_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split the fetched bars into clean and quarantine tables and return one row per record and violated rule."""
    output_dir = new_run_folder(spark, "bar-gate")
    records = read_table(spark, data_dir, "daily_bars")
    calendar = read_table(spark, data_dir, "trading_calendar")
    quarantine_daily_bars(records, calendar, output_dir)
    quarantined = read_quarantined_bars(spark, output_dir)
    return quarantined.select(
        "record_id", explode("broken_rules").alias("rule_name"), *DAILY_KEY
    )


def upsert_daily_bars(
    spark: SparkSession, data_dir: str, cutoff: date = CUTOFF_DAY
) -> DataFrame:
    """Upsert fetches in two batches split at ``cutoff``; return the table with the second batch's merge outcomes."""
    run_dir = new_run_folder(spark, "bar-table")
    table = bar_table(spark, f"{run_dir}/bars")
    batches = split_at_date(
        read_table(spark, data_dir, "daily_bars"), "fetched_at", cutoff
    )
    for batch_number, batch in enumerate(batches, start=1):
        load_fetches(batch, batch_number, table, f"{run_dir}/without_key")
    return with_merge_outcome(table.read(), len(batches))


def bar_revision_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every daily bar version with its validity interval (SCD Type 2), so past reports can be reproduced."""
    return revision_history(read_table(spark, data_dir, "daily_bars"))


def missing_trading_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each ticker's missing trading sessions as date ranges to backfill."""
    records = read_table(spark, data_dir, "daily_bars")
    calendar = read_table(spark, data_dir, "trading_calendar")
    return quality.missing_sessions(records, calendar)


def reconcile_minute_and_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare daily aggregates of the minute feed with the fetched daily bars to find mismatches."""
    return quality.reconcile_feeds(
        read_minute_bars(spark, data_dir), read_daily_bars(spark, data_dir)
    )


def reconcile_trades_and_minutes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the minute feed with trades per minute and aggregate by day to find data missing from either feed."""
    trade_candles = build_minute_candles(read_table(spark, data_dir, "trade_ticks"))
    return quality.reconcile_trades(trade_candles, read_minute_bars(spark, data_dir))


def page_elements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the text of every quote element from the stored pages."""
    return pages.extract_page_elements(
        repartition_if_few_splits(
            read_table(spark, data_dir, "quote_pages").select("page_id", "html")
        )
    )


def page_quotes_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether each scraped quote's price is within that day's trading range."""
    quotes = pages.extract_page_quotes(
        repartition_if_few_splits(read_table(spark, data_dir, "quote_pages"))
    )
    return pages.check_quotes(quotes, read_daily_bars(spark, data_dir))


def ticker_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each feed's symbols and date coverage, identifying histories split by inconsistent ticker spellings."""

    def select_catalog_columns(df: DataFrame, time_col: str) -> DataFrame:
        return df.select(
            col(df.columns[0]).alias("record"),
            "ticker",
            col(time_col).cast("date").alias("day"),
        )

    time_cols = {
        "daily_bars": "bar_date",
        "minute_polls": "bar_start",
        "trade_ticks": "traded_at",
    }
    feeds = {
        name: select_catalog_columns(read_table(spark, data_dir, name), time_col)
        for name, time_col in time_cols.items()
    }
    messages = parse_bar_messages(
        repartition_if_few_splits(read_table(spark, data_dir, "bar_messages")),
        ["ticker"],
    )
    return build_symbol_catalogue(
        {**feeds, "bar_messages": select_catalog_columns(messages, "bar_date")}
    )
