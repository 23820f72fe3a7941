"""Build and refresh the indicator index."""

import logging
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_set,
    count_if,
    isnotnull,
    isnull,
    lit,
    percentile_approx,
    when,
    xxhash64,
)

from candlemill.jobs.bar_table import merge_bars
from candlemill.operators.candles import reduce_to_daily_bars
from candlemill.operators.counting import PassingCount
from candlemill.operators.documents import build_affected_documents, to_documents
from candlemill.operators.indicators import LOOKBACK_BARS, with_indicators
from candlemill.operators.records import with_bar_types
from candlemill.operators.versions import daily_bars, drop_null_keys
from candlemill.schemas import BAR_VALUE_COLUMNS, DAILY_KEY, MIN_VERSION
from candlemill.sources.day_folders import read_day_records
from candlemill.sources.search_index import DocumentIndex, open_index
from candlemill.sources.stored_tables import ReadFilter, StoredTable
from candlemill.workspace import checkpoint_dataframe

logger = logging.getLogger(__name__)

# Calendar days needed to cover a full indicator window for a ticker that trades in every session.
_DAYS_PER_WINDOW = 35


def build_index(
    spark: SparkSession,
    store_path: str,
    index_location: str,
    roll_up_minutes: bool = False,
) -> int:
    """Upsert a document for every bar in the compacted store; return the number of records skipped for a null key.

    Records are deduplicated by ticker and day across all folders, keeping the latest version. With ``roll_up_minutes``,
    this applies only to daily records, and a day without one is aggregated from its minute bars.
    """
    records = with_bar_types(read_day_records(spark, store_path))
    records = records.select(
        *DAILY_KEY,
        "time_text",
        *BAR_VALUE_COLUMNS,
        _build_version_key().alias("version")
    )
    counter = PassingCount(records, isnull("ticker") | isnull("bar_date"))
    bars = (
        reduce_to_daily_bars(counter.rows, "version")
        if roll_up_minutes
        else daily_bars(counter.rows, ["version"])
    )
    open_index(spark, index_location).upsert(to_documents(with_indicators(bars)))
    skipped_count = counter.total()
    logger.info("Indexed %s; %d lines gave no document id.", store_path, skipped_count)
    return skipped_count


def refresh_index(
    records: DataFrame, load_number: int, bars: StoredTable, index: DocumentIndex
) -> DataFrame:
    """Merge new, late and corrected records into ``bars``, then upsert and return only the affected documents.

    The resulting index matches a full rebuild. To retry a failed refresh, reuse its ``load_number``.
    """
    is_first_load = not bars.periods()
    merge_bars(records, load_number, bars)
    if is_first_load:
        documents = to_documents(with_indicators(bars.read()))
    else:
        documents = build_affected_documents(
            _read_bars_with_lookback(records, bars), col("last_load") == load_number
        )
    index.upsert(documents)
    return documents


def _read_bars_with_lookback(records: DataFrame, bars: StoredTable) -> DataFrame:
    """Read the stored bars of each ticker in ``records``, starting at least a full window before its first record.

    Most tickers in a load change around the same day, so the preceding weeks cover their lookback. The full history
    is read only for tickers with a gap, a short history or an old correction.
    """
    by_ticker = drop_null_keys(records, DAILY_KEY).groupBy("ticker")
    changes = checkpoint_dataframe(
        by_ticker.agg(F.min("bar_date").alias("first_change"))
    )
    median_day, slots = changes.agg(
        percentile_approx("first_change", 0.5), collect_set(bars.layout.slot)
    ).first()
    cutoff = (
        date.fromordinal(
            max((median_day or date.min).toordinal() - _DAYS_PER_WINDOW, 1)
        )
        .replace(day=1)
        .isoformat()
    )
    periods = bars.periods()
    recent_filter = ReadFilter(
        [period for period in periods if period >= cutoff], slots
    )

    num_prior = count_if(col("bar_date") < col("first_change"))
    counts = (
        changes.join(bars.read(recent_filter), "ticker", "left")
        .groupBy("ticker")
        .agg(num_prior.alias("bars"))
    )
    incomplete_tickers = checkpoint_dataframe(counts.where(col("bars") < LOOKBACK_BARS))
    history_slots = incomplete_tickers.agg(collect_set(bars.layout.slot)).first()[0]
    history_filter = ReadFilter(
        [period for period in periods if period < cutoff], history_slots
    )
    return bars.read(recent_filter, history_filter, series_key="ticker").join(
        changes, "ticker", "left_semi"
    )


def _build_version_key() -> Column:
    """Build the version sort key. Records with no version or sequence rank lowest, by content hash for determinism."""
    fallback_version = array(
        lit(MIN_VERSION), lit(MIN_VERSION), xxhash64(*BAR_VALUE_COLUMNS)
    )
    return coalesce(
        "version", when(isnotnull("sequence"), array("sequence")), fallback_version
    )
