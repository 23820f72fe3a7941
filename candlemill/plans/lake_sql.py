"""DuckDB definitions of the queries in :mod:`candlemill.plans.lake`."""

from candlemill.plans.common_sql import (
    ARCHIVE_RECORDS,
    COMMANDED_DAYS,
    MESSAGES,
    PRICES,
    truncate_to_bigint,
)
from candlemill.plans.defaults import (
    CUTOFF_DAY,
    FIRST_KEPT_DAY,
    FIRST_MERGE_DAY,
    LAST_MERGE_DAY,
    LOOKUP_DAY,
    RESTART_DAY,
)

STREAM_INGEST_BARS = f"""
WITH {MESSAGES}
SELECT message_id, ticker, date_text, time_text, {PRICES}, volume, dividends, stock_splits,
       strftime(bar_date, '%Y') AS year, strftime(bar_date, '%m') AS month, strftime(bar_date, '%d') AS day
FROM parsed"""

STREAM_INGEST_RESTART = f"""
WITH {MESSAGES}
SELECT bar_date, count(*) FILTER (sent_at < DATE '{RESTART_DAY}') AS rows_first_run, count(*) AS rows_final,
       count(DISTINCT message_id) AS distinct_messages
FROM parsed GROUP BY bar_date"""

SCAN_DAY_PARTITION = f"""
WITH {MESSAGES}
SELECT message_id, ticker, time_text, {PRICES}, volume FROM parsed WHERE bar_date = DATE '{LOOKUP_DAY}'"""

COMPACT_DAYS = f"""
WITH {MESSAGES}
SELECT strftime(bar_date, '%Y/%m/%d') AS folder, ticker, bar_date, {PRICES}, volume, dividends, stock_splits
FROM parsed WHERE bar_date BETWEEN DATE '{FIRST_MERGE_DAY}' AND DATE '{LAST_MERGE_DAY}'"""

STREAM_COMPACT_DAYS = f"""
WITH {MESSAGES}, {COMMANDED_DAYS}
SELECT strftime(merge_date, '%Y/%m/%d') AS folder, commands, count(message_id) AS bars,
       CASE WHEN count(message_id) = 0 THEN 'missing' ELSE 'compacted' END AS status, sum(close_price) AS close_sum
FROM commanded LEFT JOIN parsed ON bar_date = merge_date GROUP BY merge_date, commands"""

STREAM_CONSUMER_SERVICE = f"""
WITH {MESSAGES}, {COMMANDED_DAYS},
landed AS (SELECT bar_date, count(*) AS bars FROM parsed GROUP BY bar_date)
SELECT coalesce(bar_date, merge_date) AS bar_date, coalesce(bars, 0) AS landed_bars,
       merge_date IS NOT NULL AS commanded,
       CASE WHEN merge_date IS NULL THEN 0 ELSE coalesce(bars, 0) END AS compacted_bars
FROM landed FULL JOIN commanded ON bar_date = merge_date"""

LAKE_RETENTION_JOB = f"""
WITH {MESSAGES}
SELECT bar_date, count(*) FILTER (sent_at < DATE '{CUTOFF_DAY}' AND bar_date < DATE '{FIRST_KEPT_DAY}') AS retired_bars,
       count(*) - retired_bars AS lake_bars, count(bar_date) AS compacted_bars,
       sum(close_price) FILTER (bar_date IS NOT NULL) AS close_sum
FROM parsed GROUP BY bar_date"""

SCAN_JSON_LINES = f"""
WITH {ARCHIVE_RECORDS}
SELECT folder, readable, ticker, bar_date, {PRICES}, {truncate_to_bigint("volume")} AS volume, dividends, stock_splits
FROM archive_records"""
