"""DuckDB SQL fragments shared by the reference queries.

The reference queries favour clarity over speed and share no code with the Spark jobs, so each validates the other.
"""


def finite_or_null(column: str) -> str:
    return f"CASE WHEN isfinite({column}) THEN {column} END"


def json_text(record: str, field: str) -> str:
    return f"""CASE WHEN json_type({record}, '$."{field}"') = 'VARCHAR' THEN {record} ->> '$."{field}"' END"""


def json_number(record: str, field: str) -> str:
    number = finite_or_null(f"""TRY_CAST({record} ->> '$."{field}"' AS DOUBLE)""")
    return f"""CASE WHEN json_type({record}, '$."{field}"') IN ('DOUBLE', 'BIGINT', 'UBIGINT') THEN {number} END"""


def json_of_type(text: str, expected_type: str) -> str:
    return f"CASE WHEN json_valid({text}) THEN CASE WHEN json_type({text}) = '{expected_type}' THEN CAST({text} AS JSON) END END"


def truncate_to_bigint(column: str) -> str:
    return f"TRY_CAST(trunc({column}) AS BIGINT)"


def candle_aggregates(order: str) -> str:
    """Build the OHLCV aggregate expressions for a group of bars."""
    return f"""
        first(open_price ORDER BY {order}) FILTER (open_price IS NOT NULL) AS open_price,
        max(high_price) AS high_price, min(low_price) AS low_price,
        last(close_price ORDER BY {order}) FILTER (close_price IS NOT NULL) AS close_price,
        CAST(sum(volume) AS BIGINT) AS volume"""


def indicator_ctes(bars_table: str, order: str = "bar_date") -> str:
    """Build a chain of CTEs ending in ``indicators``, which adds all standard indicators to ``bars_table``."""
    return f"""
changes AS (
    SELECT *, lag(close_price) OVER series AS prev_close,
           close_price - lag(close_price) OVER series AS price_change,
           close_price - lag(close_price, 5) OVER series AS momentum
    FROM {bars_table} WINDOW series AS (PARTITION BY ticker ORDER BY {order})),
moves AS (
    SELECT *, 100 * price_change / nullif(prev_close, 0) AS daily_return,
           CASE WHEN price_change > 0 THEN price_change ELSE 0 END AS gain,
           CASE WHEN price_change < 0 THEN -price_change ELSE 0 END AS loss
    FROM changes),
means AS (
    SELECT *, avg(close_price) OVER (series ROWS 4 PRECEDING) AS sma_5,
           avg(close_price) OVER (series ROWS 19 PRECEDING) AS sma_20,
           stddev_samp(close_price) OVER (series ROWS 19 PRECEDING) AS bb_std,
           avg(gain) OVER (series ROWS 13 PRECEDING) AS avg_gain,
           avg(loss) OVER (series ROWS 13 PRECEDING) AS avg_loss
    FROM moves WINDOW series AS (PARTITION BY ticker ORDER BY {order})),
indicators AS (
    SELECT *, sma_20 AS bb_middle, sma_20 + 2 * bb_std AS bb_upper, sma_20 - 2 * bb_std AS bb_lower,
           100 - 100 / (1 + avg_gain / nullif(avg_loss, 0)) AS rsi,
           CASE WHEN sma_5 - sma_20 > 1e-9 * abs(sma_20) THEN 'Uptrend'
                WHEN sma_20 - sma_5 > 1e-9 * abs(sma_20) THEN 'Downtrend' ELSE 'Sideways' END AS trend
    FROM means)"""


PRICES = "open_price, high_price, low_price, close_price"
INDICATOR_COLUMNS = (
    "bb_middle, bb_std, bb_upper, bb_lower, rsi, sma_5, sma_20, trend, momentum"
)
DOCUMENT_ID = "ticker || '_' || strftime(bar_date, '%Y-%m-%d') AS ticker_date"

_FINITE_PRICES = ", ".join(
    f"{finite_or_null(name)} AS {name}" for name in PRICES.split(", ")
)

_RECORD_FIELDS = f"""
    {json_text("record", "Ticker")} AS ticker,
    {json_text("record", "Date")} AS date_text,
    {json_text("record", "Time")} AS time_text,
    {json_number("record", "Open")} AS open_price,
    {json_number("record", "High")} AS high_price,
    {json_number("record", "Low")} AS low_price,
    {json_number("record", "Close")} AS close_price,
    {json_number("record", "Volume")} AS volume,
    {json_number("record", "Dividends")} AS dividends,
    {json_number("record", "Stock Splits")} AS stock_splits,
    {json_number("record", "Current Price")} AS current_price,
    CASE WHEN regexp_full_match(date_text, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') AND date_text >= '0001'
         THEN TRY_CAST(date_text AS DATE) END AS bar_date,
    regexp_full_match(time_text, '([01][0-9]|2[0-3]):[0-5][0-9]') AS has_clock_time"""

REPORT = """
SELECT ticker, avg(close_price) OVER history AS average_close_price,
       max(high_price) OVER history AS highest_price, min(low_price) OVER history AS lowest_price,
       avg(trunc(volume)) OVER history AS average_trade_volume,
       CAST(sum(trunc(volume)) OVER history AS DOUBLE) AS total_trade_volume,
       rsi, bb_middle AS bollinger_middle, bb_upper AS bollinger_upper, bb_lower AS bollinger_lower, trend, momentum
FROM indicators WINDOW history AS (PARTITION BY ticker)
QUALIFY bar_date = max(bar_date) OVER history"""

FETCHES = f"""
fetches AS (
    SELECT DISTINCT record_id, ticker, bar_date, {_FINITE_PRICES}, volume,
           {finite_or_null("dividends")} AS dividends, {finite_or_null("stock_splits")} AS stock_splits, fetched_at
    FROM daily_bars WHERE ticker IS NOT NULL AND bar_date IS NOT NULL)"""

BARS = f"""{FETCHES},
bars AS (SELECT * FROM fetches QUALIFY record_id = max(record_id) OVER (PARTITION BY ticker, bar_date))"""

PRICED = f"""{BARS},
priced AS (SELECT * FROM bars WHERE close_price > 0)"""

RETURNS = f"""{PRICED},
with_returns AS (
    SELECT *, lag(close_price) OVER (PARTITION BY ticker ORDER BY bar_date) AS prev_close,
           100 * (close_price / prev_close - 1) AS daily_return
    FROM priced),
daily_moves AS (SELECT * FROM with_returns WHERE daily_return IS NOT NULL)"""

POLLS = f"""
polls AS (
    SELECT DISTINCT record_id, poll_id, ticker, bar_start, {_FINITE_PRICES}, volume
    FROM minute_polls WHERE ticker IS NOT NULL AND bar_start IS NOT NULL)"""

MINUTES = f"""{POLLS},
minute_rows AS (SELECT * FROM polls QUALIFY record_id = max(record_id) OVER (PARTITION BY ticker, bar_start))"""

TRADES = """
trade_rows AS (
    SELECT DISTINCT trade_id, ticker, traded_at, price, shares FROM trade_ticks
    WHERE ticker IS NOT NULL AND traded_at IS NOT NULL AND isfinite(price) AND price > 0 AND shares > 0)"""

TRADE_CANDLE = """
    first(price ORDER BY traded_at, trade_id) AS open_price, max(price) AS high_price, min(price) AS low_price,
    last(price ORDER BY traded_at, trade_id) AS close_price,
    CAST(sum(shares) AS BIGINT) AS volume, count(*) AS trades"""

MESSAGES = f"""
message_records AS (SELECT *, {json_of_type("TRY(decode(payload))", "OBJECT")} AS record FROM bar_messages),
parsed AS (SELECT *, {_RECORD_FIELDS} FROM message_records)"""

COMMANDS = f"""
command_records AS (SELECT *, {json_of_type("TRY(decode(payload))", "OBJECT")} AS record FROM command_messages),
parsed_commands AS (
    SELECT message_id, sent_at, {json_text("record", "command")} AS command, {json_text("record", "date")} AS date_text,
           CASE WHEN regexp_full_match(date_text, '[0-9]{{4}}((-[0-9][0-9]?){{2}}|(/[0-9][0-9]?){{2}})')
                 AND date_text >= '0001' THEN TRY_CAST(replace(date_text, '/', '-') AS DATE) END AS merge_date,
           CASE WHEN record IS NULL THEN 'unreadable' WHEN command IS DISTINCT FROM 'merge' THEN 'not_merge'
                WHEN merge_date IS NULL THEN 'bad_date' ELSE 'ok' END AS status
    FROM command_records)"""

COMMANDED_DAYS = f"""{COMMANDS},
commanded AS (
    SELECT merge_date, count(*) AS commands, max(sent_at) AS last_command_at
    FROM parsed_commands WHERE status = 'ok' GROUP BY merge_date)"""

HISTORY_RECORDS = f"""
file_arrays AS (SELECT file_id, file_name, {json_of_type("file_text", "ARRAY")} AS content FROM history_files),
file_elements AS (
    SELECT file_id, unnest(json_extract(content, '$[*]')) AS record,
           CAST(unnest(range(CAST(json_array_length(content) AS BIGINT))) AS INTEGER) AS position
    FROM file_arrays),
history_records AS (SELECT file_id, position, {_RECORD_FIELDS} FROM file_elements WHERE json_type(record) = 'OBJECT')"""

ARCHIVE_RECORDS = f"""
archive_objects AS (
    SELECT *, {json_of_type("line_text", "OBJECT")} AS record FROM archive_lines
    WHERE regexp_matches(line_text, '[^\\s\\p{{Z}}]')),
archive_records AS (SELECT line_id, folder, record IS NOT NULL AS readable, {_RECORD_FIELDS} FROM archive_objects)"""


def latest_versions_cte(
    name: str, source_table: str, order: str, condition: str = "true"
) -> str:
    """Build the CTE ``name``, which deduplicates parsed records by ticker and day. ``order`` must sort latest first."""
    return f"""
{name} AS (
    SELECT * FROM {source_table} WHERE ticker IS NOT NULL AND bar_date IS NOT NULL AND {condition}
    QUALIFY row_number() OVER (PARTITION BY ticker, bar_date ORDER BY {order}) = 1)"""
