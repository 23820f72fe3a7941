"""DuckDB definitions of the queries in :mod:`candlemill.plans.index`."""

from candlemill.plans.common_sql import (
    ARCHIVE_RECORDS,
    BARS,
    DOCUMENT_ID,
    HISTORY_RECORDS,
    INDICATOR_COLUMNS,
    MESSAGES,
    POLLS,
    candle_aggregates,
    indicator_ctes,
    latest_versions_cte,
    truncate_to_bigint,
)
from candlemill.plans.defaults import CUTOFF_DAY, FIRST_MERGE_DAY, LAST_MERGE_DAY

_DOCUMENTS = (
    f"SELECT {DOCUMENT_ID}, close_price AS close, {INDICATOR_COLUMNS} FROM indicators"
)
_IN_MERGE_RANGE = (
    f"bar_date BETWEEN DATE '{FIRST_MERGE_DAY}' AND DATE '{LAST_MERGE_DAY}'"
)

INDICATOR_INDEX_JOB = f"""
WITH {ARCHIVE_RECORDS}, {latest_versions_cte("archived", "archive_records", "line_id DESC")}, {indicator_ctes("archived")}
SELECT {DOCUMENT_ID}, ticker, date_text AS date, open_price AS open, high_price AS high, low_price AS low,
       close_price AS close, {truncate_to_bigint("volume")} AS volume, dividends, stock_splits, {INDICATOR_COLUMNS}
FROM indicators"""

HISTORY_TO_INDEX_FLOW = f"""
WITH {HISTORY_RECORDS},
{latest_versions_cte("compacted", "history_records", "file_id DESC, position DESC", _IN_MERGE_RANGE)},
{indicator_ctes("compacted")}
{_DOCUMENTS}"""

MINUTE_FEED_TO_INDEX_FLOW = f"""
WITH {POLLS},
sent_last AS (
    SELECT * FROM polls
    QUALIFY record_id = max(record_id) OVER (PARTITION BY ticker, date_trunc('minute', bar_start))),
days AS (SELECT ticker, CAST(bar_start AS DATE) AS bar_date, {candle_aggregates("bar_start")} FROM sent_last GROUP BY 1, 2),
{indicator_ctes("days")}
SELECT {DOCUMENT_ID}, ticker, strftime(bar_date, '%Y-%m-%d') AS date, open_price AS open, high_price AS high,
       low_price AS low, close_price AS close, volume, {INDICATOR_COLUMNS}
FROM indicators"""

INDEX_INCREMENTAL_REFRESH = f"""
WITH {BARS}, {indicator_ctes("bars")}
{_DOCUMENTS}
QUALIFY max(fetched_at) OVER (PARTITION BY ticker ORDER BY bar_date ROWS 19 PRECEDING) >= DATE '{CUTOFF_DAY}'"""

STREAM_INDICATOR_INDEX = f"""
WITH {MESSAGES}, {latest_versions_cte("sent", "parsed", "message_id DESC", "time_text IS NULL")}, {indicator_ctes("sent")}
{_DOCUMENTS}"""
