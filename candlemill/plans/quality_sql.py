"""DuckDB reference SQL for the queries in :mod:`candlemill.plans.quality`, except those that parse HTML."""

from candlemill.plans.common_sql import (
    BARS,
    FETCHES,
    MINUTES,
    PRICES,
    TRADE_CANDLE,
    TRADES,
    candle_aggregates,
)
from candlemill.plans.defaults import CUTOFF_DAY

VALIDATE_DAILY_BARS = f"""
WITH records AS (
    SELECT DISTINCT *, len(list_filter([{PRICES}], lambda price: isfinite(price) AND price > 0)) = 4 AS priced
    FROM daily_bars),
judged AS (
    SELECT record_id, ticker, bar_date, unnest([
        CASE WHEN coalesce(ticker, '') = '' THEN 'no_ticker' END,
        CASE WHEN NOT regexp_full_match(ticker, '[A-Z0-9._-]*') THEN 'odd_ticker' END,
        CASE WHEN bar_date IS NULL THEN 'no_date' END,
        CASE WHEN bar_date IS NOT NULL AND is_session IS NOT TRUE THEN 'not_a_session' END,
        CASE WHEN NOT priced THEN 'bad_price' END,
        CASE WHEN priced AND (open_price NOT BETWEEN low_price AND high_price
                              OR close_price NOT BETWEEN low_price AND high_price) THEN 'bad_range' END,
        CASE WHEN coalesce(volume, -1) < 0 THEN 'bad_volume' END]) AS rule_name
    FROM records LEFT JOIN trading_calendar ON bar_date = calendar_date)
SELECT record_id, rule_name, ticker, bar_date FROM judged WHERE rule_name IS NOT NULL"""

UPSERT_DAILY_BARS = f"""
WITH {BARS},
first_seen AS (SELECT ticker, bar_date, min(fetched_at) AS first_fetch FROM fetches GROUP BY ticker, bar_date)
SELECT ticker, bar_date, record_id, {PRICES}, volume, dividends, stock_splits,
       CASE WHEN first_fetch >= DATE '{CUTOFF_DAY}' THEN 'inserted'
            WHEN fetched_at >= DATE '{CUTOFF_DAY}' THEN 'updated' ELSE 'kept' END AS outcome
FROM bars JOIN first_seen USING (ticker, bar_date)"""

BAR_REVISION_HISTORY = f"""
WITH {FETCHES},
starts AS (
    SELECT *, row_number() OVER bar AS n, count(*) OVER (PARTITION BY ticker, bar_date) AS total,
           ({PRICES}, volume, dividends, stock_splits) AS content
    FROM fetches WINDOW bar AS (PARTITION BY ticker, bar_date ORDER BY record_id)
    QUALIFY content IS DISTINCT FROM lag(content) OVER bar)
SELECT ticker, bar_date, CAST(row_number() OVER bar AS INTEGER) AS revision, record_id, close_price, volume,
       fetched_at AS valid_from, lead(fetched_at) OVER bar AS valid_to,
       coalesce(lead(n) OVER bar, total + 1) - n AS fetches
FROM starts WINDOW bar AS (PARTITION BY ticker, bar_date ORDER BY record_id)"""

MISSING_TRADING_DAYS = f"""
WITH {BARS},
sessions AS (
    SELECT calendar_date, row_number() OVER (ORDER BY calendar_date) AS n FROM trading_calendar WHERE is_session),
spans AS (SELECT ticker, min(bar_date) AS first_day, max(bar_date) AS last_day FROM bars GROUP BY ticker),
absent AS (
    SELECT ticker, calendar_date, n - row_number() OVER (PARTITION BY ticker ORDER BY n) AS gap
    FROM spans JOIN sessions ON calendar_date BETWEEN first_day AND last_day
    WHERE NOT EXISTS (SELECT 1 FROM bars WHERE bars.ticker = spans.ticker AND bar_date = calendar_date))
SELECT ticker, min(calendar_date) AS gap_start, max(calendar_date) AS gap_end, count(*) AS missing_sessions
FROM absent GROUP BY ticker, gap"""

RECONCILE_MINUTE_AND_DAILY = f"""
WITH {BARS}, {MINUTES},
rolled AS (
    SELECT ticker, CAST(bar_start AS DATE) AS bar_date, {candle_aggregates("bar_start")}, count(*) AS minutes
    FROM minute_rows GROUP BY 1, 2)
SELECT ticker, bar_date, minutes, m.close_price AS minute_close, m.volume AS minute_volume,
       d.close_price AS daily_close, d.volume AS daily_volume,
       100 * (minute_close - daily_close) / nullif(daily_close, 0) AS close_gap_pct,
       CASE WHEN record_id IS NULL THEN 'no_daily_bar' WHEN close_gap_pct IS NULL THEN 'unknown'
            WHEN round(abs(close_gap_pct), 6) <= 0.1 THEN 'match' ELSE 'mismatch' END AS status
FROM rolled m LEFT JOIN bars d USING (ticker, bar_date)"""

RECONCILE_TRADES_AND_MINUTES = f"""
WITH {MINUTES}, {TRADES},
polled AS (
    SELECT ticker, date_trunc('minute', bar_start) AS minute, {candle_aggregates("bar_start")} FROM minute_rows GROUP BY 1, 2),
traded AS (SELECT ticker, date_trunc('minute', traded_at) AS minute, {TRADE_CANDLE} FROM trade_rows GROUP BY 1, 2)
SELECT ticker, CAST(minute AS DATE) AS bar_date, count(polled.minute) AS polled_minutes,
       count(traded.minute) AS traded_minutes, count(*) FILTER (polled.minute = traded.minute) AS shared_minutes,
       count(*) FILTER (polled.close_price NOT BETWEEN traded.low_price AND traded.high_price) AS closes_outside,
       CAST(sum(polled.volume) FILTER (polled.minute = traded.minute) AS BIGINT) AS polled_volume,
       CAST(sum(traded.volume) FILTER (polled.minute = traded.minute) AS BIGINT) AS traded_volume,
       CASE WHEN polled_minutes = 0 THEN 'no_polls' WHEN traded_minutes = 0 THEN 'no_trades' ELSE 'both' END AS status
FROM polled FULL JOIN traded USING (ticker, minute) GROUP BY 1, 2"""
