"""DuckDB definitions of the queries in :mod:`candlemill.plans.indicators`."""

from candlemill.plans.common_sql import (
    BARS,
    FETCHES,
    INDICATOR_COLUMNS,
    PRICED,
    REPORT,
    RETURNS,
    candle_aggregates,
    indicator_ctes,
)

_WITH_INDICATORS = f"WITH {BARS}, {indicator_ctes('bars')}"
_SPLIT_RATIO = "CASE WHEN stock_splits > 0 THEN stock_splits ELSE 1 END"
_STATISTICS = """
    count(*) AS bars, avg(close_price) AS avg_close, max(high_price) AS highest_price, min(low_price) AS lowest_price,
    avg(volume) AS avg_volume, CAST(sum(volume) AS BIGINT) AS total_volume"""

BASIC_STATS = f"WITH {BARS} SELECT ticker, {_STATISTICS} FROM bars GROUP BY ticker"

BASIC_STATS_GLOBAL = (
    f"WITH {BARS} SELECT count(DISTINCT ticker) AS tickers, {_STATISTICS} FROM bars"
)

DAILY_RETURNS = f"{_WITH_INDICATORS} SELECT ticker, bar_date, close_price, prev_close, daily_return FROM indicators"

BOLLINGER_BANDS = f"{_WITH_INDICATORS} SELECT ticker, bar_date, bb_middle, bb_std, bb_upper, bb_lower FROM indicators"

RSI = f"{_WITH_INDICATORS} SELECT ticker, bar_date, price_change, gain, loss, avg_gain, avg_loss, rsi FROM indicators"

MOVING_AVERAGE_TREND = (
    f"{_WITH_INDICATORS} SELECT ticker, bar_date, sma_5, sma_20, trend FROM indicators"
)

MOMENTUM = (
    f"{_WITH_INDICATORS} SELECT ticker, bar_date, close_price, momentum FROM indicators"
)

INDICATORS_ALL = f"""{_WITH_INDICATORS}
SELECT ticker, bar_date, close_price, daily_return, {INDICATOR_COLUMNS} FROM indicators"""

SUMMARY_REPORT = _WITH_INDICATORS + REPORT

LATEST_INDICATORS = f"""{_WITH_INDICATORS}
SELECT ticker, bar_date, close_price, {INDICATOR_COLUMNS} FROM indicators
QUALIFY bar_date = max(bar_date) OVER (PARTITION BY ticker)"""

EMA_MACD = f"""
WITH RECURSIVE {PRICED},
numbered AS MATERIALIZED (SELECT *, row_number() OVER (PARTITION BY ticker ORDER BY bar_date) AS n FROM priced),
walk AS (
    SELECT ticker, bar_date, n, close_price AS ema_12, close_price AS ema_26, CAST(0 AS DOUBLE) AS macd_signal
    FROM numbered WHERE n = 1
    UNION ALL
    SELECT b.ticker, b.bar_date, b.n, (2 * close_price + 11 * ema_12) / 13 AS fast,
           (2 * close_price + 25 * ema_26) / 27 AS slow, 0.2 * (fast - slow) + 0.8 * macd_signal
    FROM walk JOIN numbered b ON b.ticker = walk.ticker AND b.n = walk.n + 1)
SELECT ticker, bar_date, ema_12, ema_26, ema_12 - ema_26 AS macd, macd_signal FROM walk"""

WILDER_RSI_ATR = f"""
WITH RECURSIVE {RETURNS},
steps AS MATERIALIZED (
    SELECT ticker, bar_date, row_number() OVER (PARTITION BY ticker ORDER BY bar_date) AS n,
           greatest(close_price - prev_close, 0) AS gain, greatest(prev_close - close_price, 0) AS loss,
           greatest(high_price, low_price, close_price, prev_close)
               - least(high_price, low_price, close_price, prev_close) AS true_range
    FROM daily_moves),
walk AS (
    SELECT ticker, max(bar_date) AS bar_date, max(n) AS n, avg(gain) AS g, avg(loss) AS l, avg(true_range) AS atr
    FROM steps WHERE n <= 14 GROUP BY ticker HAVING count(*) = 14
    UNION ALL
    SELECT s.ticker, s.bar_date, s.n, (13 * g + gain) / 14, (13 * l + loss) / 14, (13 * atr + true_range) / 14
    FROM walk JOIN steps s ON s.ticker = walk.ticker AND s.n = walk.n + 1)
SELECT ticker, bar_date, 100 * g / nullif(g + l, 0) AS wilder_rsi, atr FROM walk"""

PERIOD_BARS = f"""
WITH {BARS},
periods AS (SELECT *, unnest(['week', 'month']) AS period_kind FROM bars)
SELECT ticker, period_kind, CAST(date_trunc(period_kind, bar_date) AS DATE) AS period_start,
       {candle_aggregates("bar_date")}, count(*) AS bars
FROM periods GROUP BY 1, 2, 3"""

SPLIT_ADJUSTED_BARS = f"""
WITH {BARS}
SELECT ticker, bar_date, coalesce(product({_SPLIT_RATIO}) OVER later, 1) AS split_factor,
       open_price / split_factor AS adj_open, high_price / split_factor AS adj_high,
       low_price / split_factor AS adj_low, close_price / split_factor AS adj_close,
       volume * split_factor AS adj_volume
FROM bars WINDOW later AS (PARTITION BY ticker ORDER BY bar_date ROWS BETWEEN 1 FOLLOWING AND UNBOUNDED FOLLOWING)"""

TOTAL_RETURN_INDEX = f"""
WITH {RETURNS}
SELECT ticker, bar_date,
       100 * product(coalesce({_SPLIT_RATIO} * close_price / prev_close, 1)) OVER so_far AS price_index,
       100 * product(coalesce({_SPLIT_RATIO} * (close_price + greatest(dividends, 0)) / prev_close, 1)) OVER so_far
           AS total_index
FROM with_returns WINDOW so_far AS (PARTITION BY ticker ORDER BY bar_date)"""

# Replicate the history for each report, replacing ticker with a (name, report_date) composite key.
REPLAY_PAST_REPORTS = f"""
WITH {FETCHES},
report_dates AS (SELECT DISTINCT ticker AS name, CAST(fetched_at AS DATE) AS report_date FROM fetches),
known AS (
    SELECT fetches.* REPLACE (struct_pack(name, report_date) AS ticker)
    FROM fetches JOIN report_dates ON ticker = name AND CAST(fetched_at AS DATE) <= report_date
    QUALIFY record_id = max(record_id) OVER (PARTITION BY name, report_date, bar_date)),
{indicator_ctes("known")},
spans AS (SELECT ticker, count(*) AS bars, max(bar_date) AS last_date FROM known GROUP BY ticker)
SELECT ticker.name AS ticker, ticker.report_date, * EXCLUDE (ticker) FROM spans JOIN ({REPORT}) USING (ticker)"""
