"""DuckDB definitions of the final state of the streaming views in :mod:`candlemill.plans.live` after a full replay."""

from candlemill.plans.common_sql import (
    MESSAGES,
    MINUTES,
    PRICED,
    TRADE_CANDLE,
    TRADES,
    candle_aggregates,
    indicator_ctes,
)

STREAM_MINUTE_BARS = f"""
WITH {TRADES}
SELECT ticker, date_trunc('minute', traded_at) AS bar_start, {TRADE_CANDLE} FROM trade_rows GROUP BY 1, 2"""

STREAM_BAND_ALERTS = f"""
WITH {TRADES}, {PRICED}, {indicator_ctes("priced")},
judged AS (
    SELECT t.*, CAST(traded_at AS DATE) AS trade_date,
           CASE WHEN price - bb_upper > 1e-9 * price THEN 'upper'
                WHEN bb_lower - price > 1e-9 * price THEN 'lower' END AS side,
           CASE side WHEN 'upper' THEN bb_upper ELSE bb_lower END AS band
    FROM trade_rows t ASOF JOIN indicators b ON t.ticker = b.ticker AND CAST(traded_at AS DATE) > b.bar_date)
SELECT ticker, trade_date, side, band, count(*) AS breaches,
       first(trade_id ORDER BY traded_at, trade_id) AS first_trade_id,
       first(price ORDER BY traded_at, trade_id) AS first_price
FROM judged WHERE side IS NOT NULL GROUP BY ticker, trade_date, side, band"""

STREAM_DAILY_ROLLUP = f"""
WITH {MINUTES}
SELECT ticker, CAST(bar_start AS DATE) AS bar_date, {candle_aggregates("bar_start")}, count(*) AS minutes
FROM minute_rows GROUP BY 1, 2"""

STREAM_FEED_SESSIONS = """
WITH times AS (SELECT DISTINCT ticker, polled_at FROM minute_polls WHERE ticker IS NOT NULL),
pauses AS (
    SELECT *, polled_at > lag(polled_at) OVER (PARTITION BY ticker ORDER BY polled_at) + INTERVAL 180 SECOND AS outage
    FROM times),
numbered AS (SELECT *, count(*) FILTER (outage) OVER (PARTITION BY ticker ORDER BY polled_at) AS run FROM pauses)
SELECT ticker, min(polled_at) AS run_start, max(polled_at) AS run_end, count(DISTINCT poll_id) AS polls,
       count(DISTINCT record_id) AS records,
       lag(max(polled_at)) OVER (PARTITION BY ticker ORDER BY run) AS previous_end
FROM minute_polls JOIN numbered USING (ticker, polled_at) GROUP BY ticker, run"""

STREAM_LATEST_QUOTES = f"""
WITH {MESSAGES}
SELECT ticker, message_id, bar_date, time_text, close_price, current_price
FROM parsed WHERE ticker IS NOT NULL AND bar_date IS NOT NULL AND has_clock_time
QUALIFY row_number() OVER (PARTITION BY ticker ORDER BY bar_date DESC, time_text DESC, message_id DESC) = 1"""

STREAM_FEED_HEALTH = f"""
WITH {MESSAGES},
windowed AS (
    SELECT *, time_bucket(INTERVAL 15 MINUTE, sent_at) - to_minutes(unnest([0, 15, 30, 45])) AS window_start
    FROM parsed)
SELECT window_start, count(*) AS messages, CAST(coalesce(sum(octet_length(payload)), 0) AS BIGINT) AS payload_bytes,
       count(*) FILTER (bar_date IS NULL) AS undated,
       count(*) FILTER (bar_date < CAST(sent_at AS DATE)) AS backfilled
FROM windowed GROUP BY window_start"""

STREAM_DEDUPE_MESSAGES = """
SELECT sent_at, sha256(payload) AS payload_sha256, min(message_id) AS message_id
FROM bar_messages WHERE octet_length(payload) > 0 GROUP BY sent_at, payload"""
