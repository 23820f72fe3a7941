"""DuckDB definitions of the exact (non-approximate) queries in :mod:`candlemill.plans.intraday`."""

from candlemill.plans.common_sql import (
    INDICATOR_COLUMNS,
    MINUTES,
    POLLS,
    PRICES,
    TRADE_CANDLE,
    TRADES,
    candle_aggregates,
    indicator_ctes,
)
from candlemill.plans.defaults import HISTORY_END, HISTORY_START

MINUTE_BARS = f"""
WITH {TRADES},
candles AS (
    SELECT ticker, strftime(traded_at, '%Y-%m-%d') AS date_text, strftime(traded_at, '%H:%M') AS time_text,
           {TRADE_CANDLE}
    FROM trade_rows GROUP BY 1, 2, 3)
SELECT *, first_value(close_price) OVER (PARTITION BY ticker, date_text ORDER BY time_text DESC) AS current_price
FROM candles"""

DAILY_BARS_RANGE = f"""
WITH {TRADES}
SELECT ticker, CAST(traded_at AS DATE) AS bar_date, {TRADE_CANDLE}
FROM trade_rows WHERE traded_at >= DATE '{HISTORY_START}' AND traded_at < DATE '{HISTORY_END}' GROUP BY 1, 2"""

SESSION_BARS = f"""
WITH {TRADES}
SELECT ticker, CAST(traded_at AS DATE) AS bar_date,
       CASE WHEN is_session IS NOT TRUE THEN 'closed'
            WHEN traded_at < calendar_date + TIME '09:30' THEN 'before'
            WHEN traded_at < calendar_date + TIME '09:30' + to_minutes(coalesce(session_minutes, 390)) THEN 'regular'
            ELSE 'after' END AS session_part, {TRADE_CANDLE}
FROM trade_rows LEFT JOIN trading_calendar ON calendar_date = CAST(traded_at AS DATE) GROUP BY 1, 2, 3"""

DEDUPE_MINUTE_POLLS = f"""
WITH {MINUTES},
versions AS (
    SELECT ticker, bar_start, count(*) AS copies, count(DISTINCT ({PRICES}, volume)) > 1 AS revised
    FROM polls GROUP BY ticker, bar_start)
SELECT ticker, bar_start, record_id, {PRICES}, volume, copies, revised
FROM minute_rows JOIN versions USING (ticker, bar_start)"""

RESAMPLE_INTRADAY_BARS = f"""
WITH {MINUTES},
widened AS (SELECT *, unnest([5, 15, 60]) AS width_minutes FROM minute_rows)
SELECT ticker, width_minutes, time_bucket(to_minutes(width_minutes), bar_start) AS bucket_start,
       {candle_aggregates("bar_start")}, count(*) AS minutes
FROM widened GROUP BY 1, 2, 3"""

FILL_MINUTE_GAPS = f"""
WITH {POLLS},
whole_minutes AS (SELECT * REPLACE (date_trunc('minute', bar_start) AS bar_start) FROM polls),
latest AS (SELECT * FROM whole_minutes QUALIFY record_id = max(record_id) OVER (PARTITION BY ticker, bar_start)),
grid AS (
    SELECT ticker, unnest(generate_series(min(bar_start), max(bar_start), INTERVAL 1 MINUTE)) AS bar_start
    FROM latest GROUP BY ticker, CAST(bar_start AS DATE))
SELECT ticker, bar_start,
       last_value(close_price IGNORE NULLS) OVER (PARTITION BY ticker, CAST(bar_start AS DATE) ORDER BY bar_start)
           AS close_price,
       CASE WHEN record_id IS NULL THEN 0 ELSE volume END AS volume, record_id IS NULL AS is_filled
FROM grid LEFT JOIN latest USING (ticker, bar_start)"""

INTRADAY_INDICATORS = f"""
WITH {MINUTES}, {indicator_ctes("minute_rows", "bar_start")}
SELECT ticker, bar_start, close_price, {INDICATOR_COLUMNS} FROM indicators"""

TRAILING_TIME_BANDS = f"""
WITH {TRADES}
SELECT trade_id, ticker, count(*) OVER recent AS window_trades, avg(price) OVER recent AS bb_middle,
       bb_middle + 2 * stddev_samp(price) OVER recent AS bb_upper,
       bb_middle - 2 * stddev_samp(price) OVER recent AS bb_lower
FROM trade_rows
WINDOW recent AS (
    PARTITION BY ticker ORDER BY traded_at
    RANGE BETWEEN INTERVAL 20 MINUTE - INTERVAL 1 MICROSECOND PRECEDING AND CURRENT ROW)"""

RUNNING_VWAP = f"""
WITH {TRADES}
SELECT trade_id, ticker, CAST(traded_at AS DATE) AS bar_date, CAST(sum(shares) OVER so_far AS BIGINT) AS day_volume,
       sum(price * shares) OVER so_far / day_volume AS vwap,
       max(price) OVER so_far AS day_high, min(price) OVER so_far AS day_low
FROM trade_rows WINDOW so_far AS (PARTITION BY ticker, CAST(traded_at AS DATE) ORDER BY traded_at, trade_id)"""

TRADES_ASOF_MINUTE_BAR = f"""
WITH {TRADES}, {MINUTES},
closed AS (SELECT *, bar_start + INTERVAL 1 MINUTE AS bar_end FROM minute_rows WHERE close_price > 0)
SELECT trade_id, t.ticker, price, bar_start, close_price AS bar_close,
       100 * (price - close_price) / close_price AS gap_pct
FROM trade_rows t ASOF LEFT JOIN closed b ON t.ticker = b.ticker AND traded_at >= bar_end"""

CHART_DOWNSAMPLE = f"""
WITH {TRADES},
hourly AS (SELECT *, date_trunc('hour', traded_at) AS hour_start FROM trade_rows)
SELECT trade_id, ticker, hour_start, traded_at, price,
       row_number() OVER (one_hour ORDER BY traded_at, trade_id) = 1 AS is_first,
       row_number() OVER (one_hour ORDER BY traded_at DESC, trade_id DESC) = 1 AS is_last,
       row_number() OVER (one_hour ORDER BY price, traded_at, trade_id) = 1 AS is_low,
       row_number() OVER (one_hour ORDER BY price DESC, traded_at, trade_id) = 1 AS is_high
FROM hourly WINDOW one_hour AS (PARTITION BY ticker, hour_start)
QUALIFY is_first OR is_last OR is_low OR is_high"""

TRADE_ARRIVAL_DELAYS = f"""
WITH {TRADES},
deliveries AS (SELECT trade_id, received_at, count(*) AS copies FROM trade_ticks GROUP BY 1, 2),
delays AS (SELECT *, epoch(received_at - traded_at) AS delay FROM trade_rows JOIN deliveries USING (trade_id))
SELECT CAST(traded_at AS DATE) AS trade_date, count(*) AS trades, CAST(sum(copies - 1) AS BIGINT) AS redelivered,
       count(*) FILTER (delay > 1) AS over_a_second, count(*) FILTER (delay > 60) AS over_a_minute,
       count(*) FILTER (delay > 3600) AS over_an_hour, count(*) FILTER (delay > 86400) AS over_a_day,
       max(delay) AS longest_delay_seconds
FROM delays GROUP BY 1"""
