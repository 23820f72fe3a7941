"""DuckDB reference SQL for the queries in :mod:`candlemill.plans.histories`."""

from candlemill.plans.common_sql import (
    BARS,
    HISTORY_RECORDS,
    PRICES,
    REPORT,
    indicator_ctes,
    latest_versions_cte,
    truncate_to_bigint,
)
from candlemill.plans.defaults import FEATURED_TICKER, HISTORY_END, HISTORY_START


def _build_analysis_ctes(condition: str = "true") -> str:
    bars_cte = latest_versions_cte(
        "history_bars", "history_records", "file_id DESC, position DESC", condition
    )
    return f"WITH {HISTORY_RECORDS}, {bars_cte}, {indicator_ctes('history_bars')}"


_FEATURED_FILES = f"SELECT file_id FROM history_files WHERE file_name = '{FEATURED_TICKER}_stock_data.json'"

SCAN_JSON_ARRAY = f"""
WITH {HISTORY_RECORDS},
counted AS (SELECT file_id, count(*) AS records FROM history_records GROUP BY file_id),
usable AS (
    SELECT file_id, count(*) AS usable_records, min(bar_date) AS first_date, max(bar_date) AS last_date,
           count(*) - count(close_price) AS null_closes, CAST(sum({truncate_to_bigint("volume")}) AS BIGINT) AS total_volume
    FROM history_records WHERE ticker IS NOT NULL AND bar_date IS NOT NULL GROUP BY file_id)
SELECT file_id, file_name, content IS NOT NULL AS readable, coalesce(records, 0) AS records,
       coalesce(usable_records, 0) AS usable_records, first_date, last_date,
       coalesce(null_closes, 0) AS null_closes, total_volume
FROM file_arrays LEFT JOIN counted USING (file_id) LEFT JOIN usable USING (file_id)"""

HISTORY_CLOSE_CONFLICTS = f"""
WITH {HISTORY_RECORDS}
SELECT ticker, bar_date, count(*) AS records, max(file_id) AS file_id,
       last(close_price ORDER BY file_id, position) AS close_price,
       min(close_price) AS lowest_close, max(close_price) AS highest_close,
       count(*) FILTER (close_price IS NULL) AS null_closes
FROM history_records WHERE ticker IS NOT NULL AND bar_date IS NOT NULL
GROUP BY ticker, bar_date HAVING count(DISTINCT close_price) + sign(null_closes) > 1"""

STOCK_ANALYSIS_JOB = _build_analysis_ctes() + REPORT

TICKER_ANALYSIS_ENTRY = _build_analysis_ctes(f"file_id IN ({_FEATURED_FILES})") + REPORT

INDICATOR_TABLE_JOB = f"""{_build_analysis_ctes()}
SELECT ticker, bar_date, prev_close, daily_return, bb_middle, bb_std, bb_upper, bb_lower, price_change, gain, loss,
       avg_gain, avg_loss, rsi, sma_5, sma_20, trend, momentum
FROM indicators"""

EXPORT_DAILY_HISTORY = f"""
WITH {BARS}
SELECT ticker, strftime(bar_date, '%Y-%m-%d') AS date_text, {PRICES}, volume, dividends, stock_splits
FROM bars WHERE bar_date >= DATE '{HISTORY_START}' AND bar_date < DATE '{HISTORY_END}'"""
