"""DuckDB reference SQL for the exact (non-approximate) queries in :mod:`candlemill.plans.market`."""

from candlemill.plans.common_sql import BARS, MINUTES, PRICED, RETURNS, indicator_ctes

_WITH_INDICATORS = f"WITH {PRICED}, {indicator_ctes('priced')}"
_SERIES = "series AS (PARTITION BY ticker ORDER BY bar_date)"

TREND_RUNS = f"""{_WITH_INDICATORS},
islands AS (
    SELECT *, row_number() OVER series - row_number() OVER (PARTITION BY ticker, trend ORDER BY bar_date) AS island
    FROM indicators WINDOW {_SERIES})
SELECT ticker, min(bar_date) AS start_date, max(bar_date) AS end_date, trend,
       lag(trend) OVER (PARTITION BY ticker ORDER BY min(bar_date)) AS previous_trend, count(*) AS bars,
       100 * (arg_max(close_price, bar_date) / arg_min(close_price, bar_date) - 1) AS change_pct
FROM islands GROUP BY ticker, trend, island"""

BOLLINGER_BREAKOUTS = f"""{_WITH_INDICATORS},
sided AS (
    SELECT *, CASE WHEN close_price - bb_upper > 1e-9 * close_price THEN 'upper'
                   WHEN bb_lower - close_price > 1e-9 * close_price THEN 'lower' END AS side
    FROM indicators),
islands AS (
    SELECT *, row_number() OVER series - row_number() OVER (PARTITION BY ticker, side ORDER BY bar_date) AS island
    FROM sided WINDOW {_SERIES})
SELECT ticker, bar_date, side, close_price, CASE side WHEN 'upper' THEN bb_upper ELSE bb_lower END AS band,
       CAST(row_number() OVER (PARTITION BY ticker, side, island ORDER BY bar_date) AS INTEGER) AS streak
FROM islands WHERE side IS NOT NULL"""

RSI_SIGNAL_OUTCOMES = f"""{_WITH_INDICATORS},
by_horizon AS (
    SELECT ticker, bar_date, close_price, round(rsi, 6) AS rsi, unnest([1, 5, 20]) AS horizon FROM indicators),
outcomes AS (
    SELECT horizon, 100 * (lead(close_price, horizon) OVER series / close_price - 1) AS outcome,
           CASE WHEN rsi > 70 AND lag(rsi) OVER series <= 70 THEN 'overbought'
                WHEN rsi < 30 AND lag(rsi) OVER series >= 30 THEN 'oversold' END AS signal_kind
    FROM by_horizon WINDOW series AS (PARTITION BY ticker, horizon ORDER BY bar_date))
SELECT signal_kind, horizon, count(*) AS signals, avg(outcome) AS mean_outcome, median(outcome) AS median_outcome,
       count(*) FILTER (outcome > 0) / count(*) AS up_share
FROM outcomes WHERE signal_kind IS NOT NULL AND outcome IS NOT NULL GROUP BY signal_kind, horizon"""

SMA_PAIR_SWEEP = f"""
WITH {PRICED},
by_short AS (SELECT ticker, bar_date, close_price, unnest([5, 10, 20]) AS short_bars FROM priced),
by_pair AS (SELECT *, unnest([20, 50, 100]) AS long_bars FROM by_short),
averaged AS (
    SELECT *, avg(close_price) OVER (series ROWS short_bars - 1 PRECEDING) AS fast,
           avg(close_price) OVER (series ROWS long_bars - 1 PRECEDING) AS slow, fast - slow > 1e-9 * slow AS up
    FROM by_pair WHERE short_bars < long_bars
    WINDOW series AS (PARTITION BY ticker, short_bars, long_bars ORDER BY bar_date)),
steps AS (
    SELECT *, lag(up) OVER series AS was_up, lead(close_price) OVER series / close_price AS next_ratio
    FROM averaged WINDOW series AS (PARTITION BY ticker, short_bars, long_bars ORDER BY bar_date))
SELECT ticker, short_bars, long_bars, count(*) FILTER (up AND was_up IS NOT TRUE) AS entries,
       count(next_ratio) FILTER (up) AS bars_held, coalesce(product(next_ratio) FILTER (up), 1) AS growth,
       arg_max(close_price, bar_date) / arg_min(close_price, bar_date) AS hold_growth
FROM steps GROUP BY ticker, short_bars, long_bars"""

VOLUME_SPIKES = f"""
WITH {BARS}
SELECT ticker, bar_date, volume, median(volume) OVER earlier AS usual_volume, volume / usual_volume AS volume_ratio
FROM bars WHERE volume >= 0
WINDOW earlier AS (PARTITION BY ticker ORDER BY bar_date ROWS BETWEEN 20 PRECEDING AND 1 PRECEDING)
QUALIFY count(*) OVER earlier = 20 AND usual_volume > 0 AND volume > 3 * usual_volume"""

PRICE_SWINGS = f"""
WITH RECURSIVE {PRICED},
numbered AS MATERIALIZED (
    SELECT ticker, row_number() OVER series AS n, struct_pack(bar_date, close_price) AS bar
    FROM priced WINDOW {_SERIES}),
walk AS (
    SELECT ticker, n, bar, false AS turned, true AS rising, bar AS extreme, bar AS old_extreme
    FROM numbered WHERE n = 1
    UNION ALL
    SELECT b.ticker, b.n, b.bar,
           CASE WHEN rising THEN round(b.bar.close_price / extreme.close_price, 9) <= 0.95
                ELSE round(b.bar.close_price / extreme.close_price, 9) >= 1.05 END AS turns,
           rising <> turns,
           CASE WHEN turns OR sign(b.bar.close_price - extreme.close_price) = if(rising, 1, -1)
                THEN b.bar ELSE extreme END,
           extreme
    FROM walk JOIN numbered b ON b.ticker = walk.ticker AND b.n = walk.n + 1)
SELECT ticker, old_extreme.bar_date AS bar_date, if(rising, 'trough', 'peak') AS kind,
       old_extreme.close_price AS close_price, bar.bar_date AS confirmed_on
FROM walk WHERE turned"""

MARKET_BREADTH = f"""{_WITH_INDICATORS}
SELECT bar_date, count(*) AS tickers, count(*) FILTER (price_change > 0) AS advancers,
       count(*) FILTER (price_change < 0) AS decliners, count(*) FILTER (trend = 'Uptrend') AS uptrends,
       count(*) FILTER (trend = 'Downtrend') AS downtrends,
       CAST(sum(advancers - decliners) OVER (ORDER BY bar_date) AS BIGINT) AS advance_decline_line
FROM indicators GROUP BY bar_date"""

TOP_MOVERS = f"""
WITH {RETURNS},
ranked AS (
    SELECT *, 'gainer' AS side,
           row_number() OVER (PARTITION BY bar_date ORDER BY round(daily_return, 6) DESC, ticker) AS place
    FROM daily_moves WHERE close_price > prev_close
    UNION ALL
    SELECT *, 'loser', row_number() OVER (PARTITION BY bar_date ORDER BY round(daily_return, 6), ticker)
    FROM daily_moves WHERE close_price < prev_close)
SELECT bar_date, side, CAST(place AS INTEGER) AS place, ticker, close_price, daily_return
FROM ranked WHERE place <= 10"""

ROLLING_RISK = f"""
WITH {RETURNS}
SELECT ticker, bar_date, stddev_samp(daily_return) OVER (series ROWS 19 PRECEDING) * sqrt(252) AS volatility,
       max(close_price) OVER (series RANGE INTERVAL 364 DAY PRECEDING) AS year_high,
       min(close_price) OVER (series RANGE INTERVAL 364 DAY PRECEDING) AS year_low,
       close_price = year_high AS at_year_high
FROM with_returns WINDOW {_SERIES}"""

REALIZED_VOLATILITY = f"""
WITH {MINUTES},
buckets AS (
    SELECT ticker, CAST(bar_start AS DATE) AS bar_date, time_bucket(INTERVAL 5 MINUTE, bar_start) AS bucket_start,
           arg_max(close_price, bar_start) AS last_close
    FROM minute_rows WHERE close_price > 0 GROUP BY 1, 2, 3),
steps AS (
    SELECT *, 100 * ln(last_close / lag(last_close) OVER (PARTITION BY ticker, bar_date ORDER BY bucket_start)) AS step
    FROM buckets QUALIFY step IS NOT NULL)
SELECT ticker, bar_date, count(*) AS observations, sqrt(sum(step * step)) AS volatility, max(abs(step)) AS largest_move
FROM steps GROUP BY ticker, bar_date"""

MAX_DRAWDOWN = f"""
WITH {PRICED},
falls AS (
    SELECT *, max(close_price) OVER series AS peak, 100 * (1 - close_price / peak) AS fall
    FROM priced WINDOW {_SERIES}),
worst AS (
    SELECT ticker, bar_date AS trough, peak, fall, max(fall) OVER (PARTITION BY ticker) > 0 AS fell FROM falls
    QUALIFY row_number() OVER (PARTITION BY ticker ORDER BY round(fall, 6) DESC, bar_date) = 1)
SELECT ticker, fall AS max_drawdown_pct, min(bar_date) FILTER (fell AND close_price = peak) AS peak_date,
       min(trough) FILTER (fell) AS trough_date,
       min(bar_date) FILTER (fell AND bar_date > trough AND close_price >= peak) AS recovery_date
FROM worst JOIN priced USING (ticker) GROUP BY ticker, fall"""

MARKET_BETA = f"""
WITH {RETURNS},
paired AS (SELECT ticker, daily_return AS y, avg(daily_return) OVER (PARTITION BY bar_date) AS x FROM daily_moves)
SELECT ticker, count(*) AS observations,
       CASE WHEN min(x) < max(x) THEN regr_slope(y, x) END AS beta,
       CASE WHEN min(x) < max(x) THEN regr_intercept(y, x) END AS alpha,
       CASE WHEN min(x) < max(x) AND min(y) < max(y) THEN corr(y, x) END AS correlation
FROM paired GROUP BY ticker HAVING count(*) >= 20"""
