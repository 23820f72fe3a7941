"""DuckDB reference SQL for the queries in :mod:`candlemill.plans.messages`.

Number formatting in bar messages depends on the JSON serializer, so queries that produce bar messages omit
the serialized message column here.
"""

from candlemill.plans.common_sql import (
    BARS,
    COMMANDS,
    HISTORY_RECORDS,
    MESSAGES,
    POLLS,
    PRICES,
    candle_aggregates,
    truncate_to_bigint,
)
from candlemill.plans.defaults import (
    FEATURED_TICKER,
    FIRST_MERGE_DAY,
    HISTORY_END,
    HISTORY_START,
    LAST_MERGE_DAY,
)

HISTORY_MESSAGE_FIELDS = f"""
WITH {HISTORY_RECORDS}
SELECT file_id, position, ticker, date_text, close_price, volume FROM history_records"""

MINUTE_MESSAGE_FIELDS = f"""
WITH {POLLS}
SELECT record_id, poll_id, ticker, strftime(bar_start, '%Y-%m-%d') AS date_text,
       strftime(bar_start, '%H:%M') AS time_text, {PRICES}, volume,
       first_value(close_price) OVER (PARTITION BY poll_id, ticker ORDER BY bar_start DESC, record_id DESC)
           AS current_price
FROM polls"""

PUBLISH_MERGE_COMMANDS = f"""
WITH {MESSAGES},
calendar AS (
    SELECT CAST(unnest(generate_series(DATE '{FIRST_MERGE_DAY}', DATE '{LAST_MERGE_DAY}', INTERVAL 1 DAY)) AS DATE)
        AS bar_date)
SELECT CAST(bar_date AS VARCHAR) AS date_text, 'merge' AS command,
       CAST(json_object('command', 'merge', 'date', CAST(bar_date AS VARCHAR)) AS VARCHAR) AS message,
       count(message_id) AS waiting_bars
FROM calendar LEFT JOIN parsed USING (bar_date) GROUP BY bar_date"""

PARSE_BAR_MESSAGES = f"""
WITH {MESSAGES}
SELECT message_id, record IS NOT NULL AS readable, ticker, bar_date, time_text, {PRICES}, volume, dividends,
       stock_splits, current_price
FROM parsed"""

PARSE_COMMANDS = f"""
WITH {COMMANDS}
SELECT message_id, command, date_text, merge_date, strftime(merge_date, '%Y/%m/%d') AS folder, status
FROM parsed_commands"""

QUARANTINE_BAR_MESSAGES = f"""
WITH {MESSAGES},
judged AS (
    SELECT message_id, coalesce(octet_length(payload), 0) AS payload_bytes,
           CASE WHEN payload_bytes = 0 THEN 'empty'
                WHEN record IS NULL THEN 'unreadable'
                WHEN coalesce(replace(ticker, ' ', ''), '') = '' THEN 'no_ticker'
                WHEN bar_date IS NULL THEN 'bad_date'
                WHEN json_type(record, '$.Time') <> 'NULL' AND has_clock_time IS NOT TRUE THEN 'bad_time'
                WHEN list_count([{PRICES}, volume]) < 5 THEN 'bad_number' END AS reason
    FROM parsed)
SELECT message_id, reason, payload_bytes FROM judged WHERE reason IS NOT NULL"""

DAILY_SERIES_FROM_MESSAGES = f"""
WITH {MESSAGES},
latest AS (
    SELECT ticker, bar_date, time_text, {PRICES}, {truncate_to_bigint("volume")} AS volume FROM parsed
    WHERE ticker IS NOT NULL AND bar_date IS NOT NULL AND has_clock_time IS NOT FALSE
    QUALIFY message_id = max(message_id) OVER (PARTITION BY ticker, bar_date, time_text)),
chosen AS (
    SELECT *, count(time_text) OVER one_day AS minutes,
           if(minutes < count(*) OVER one_day, 'daily', 'minutes') AS origin
    FROM latest WINDOW one_day AS (PARTITION BY ticker, bar_date)
    QUALIFY origin = 'minutes' OR time_text IS NULL)
SELECT ticker, bar_date, origin, minutes, {candle_aggregates("time_text")} FROM chosen GROUP BY 1, 2, 3, 4"""

TOPIC_PARTITION_AUDIT = """
WITH both_topics AS (
    SELECT 'bar_messages' AS topic, * FROM bar_messages UNION ALL SELECT 'command_messages', * FROM command_messages)
SELECT topic, topic_partition, count(*) AS messages,
       CAST(coalesce(sum(octet_length(payload)), 0) AS BIGINT) AS payload_bytes,
       min(topic_offset) AS first_offset, max(topic_offset) AS last_offset,
       last_offset - first_offset + 1 - count(DISTINCT topic_offset) AS missing_offsets,
       count(*) - count(DISTINCT topic_offset) AS repeated_offsets
FROM both_topics GROUP BY topic, topic_partition"""

MESSAGE_FIELD_PROFILE = f"""
WITH {MESSAGES},
sent_fields AS (
    SELECT sent_at, field.key AS field_name,
           CASE WHEN field.type IN ('DOUBLE', 'BIGINT', 'UBIGINT') THEN 'number'
                WHEN field.type = 'VARCHAR' THEN 'string' ELSE lower(field.type) END AS value_type,
           CASE WHEN field.key IN ('Ticker', 'Date', 'Time') THEN 'string'
                WHEN field.key IN ('Open', 'High', 'Low', 'Close', 'Volume', 'Dividends', 'Stock Splits',
                                   'Current Price') THEN 'number' END AS expected_type
    FROM message_records, json_each(record) AS field)
SELECT field_name, value_type, count(*) AS occurrences, min(sent_at) AS first_sent_at, max(sent_at) AS last_sent_at,
       CASE WHEN expected_type IS NULL THEN 'ignored'
            WHEN value_type IN (expected_type, 'null') THEN 'read' ELSE 'mistyped' END AS handling
FROM sent_fields GROUP BY field_name, value_type, expected_type"""

TICKER_FEED_ENTRY = f"""
WITH {BARS}, {POLLS}
SELECT 'daily' AS message_kind, ticker, strftime(bar_date, '%Y-%m-%d') AS date_text, NULL AS time_text, {PRICES},
       volume, dividends, stock_splits, NULL AS current_price
FROM bars WHERE ticker = '{FEATURED_TICKER}' AND bar_date >= DATE '{HISTORY_START}' AND bar_date < DATE '{HISTORY_END}'
UNION ALL
SELECT 'minute', ticker, strftime(bar_start, '%Y-%m-%d'), strftime(bar_start, '%H:%M'), {PRICES}, volume, NULL, NULL,
       first(close_price) OVER (PARTITION BY poll_id ORDER BY bar_start DESC, record_id DESC)
FROM polls WHERE ticker = '{FEATURED_TICKER}'"""
