"""Column names, schemas and JSON field mappings for bars and commands."""

PRICE_COLUMNS = ("open_price", "high_price", "low_price", "close_price")
CANDLE_COLUMNS = (*PRICE_COLUMNS, "volume")
BAR_VALUE_COLUMNS = (*CANDLE_COLUMNS, "dividends", "stock_splits")
CANDLE_SCHEMA = "open_price double, high_price double, low_price double, close_price double, volume bigint"
BAR_VALUE_SCHEMA = f"{CANDLE_SCHEMA}, dividends double, stock_splits double"

DAILY_KEY = ("ticker", "bar_date")
MINUTE_KEY = ("ticker", "bar_start")

# The JSON wire formats, as column name -> (field name, type).
DAILY_RECORD = {
    "ticker": ("Ticker", "string"),
    "date_text": ("Date", "string"),
    "open_price": ("Open", "double"),
    "high_price": ("High", "double"),
    "low_price": ("Low", "double"),
    "close_price": ("Close", "double"),
    "volume": ("Volume", "double"),
    "dividends": ("Dividends", "double"),
    "stock_splits": ("Stock Splits", "double"),
}
MINUTE_RECORD = {
    "ticker": ("Ticker", "string"),
    "time_text": ("Time", "string"),
    "date_text": ("Date", "string"),
    "open_price": ("Open", "double"),
    "high_price": ("High", "double"),
    "low_price": ("Low", "double"),
    "close_price": ("Close", "double"),
    "volume": ("Volume", "bigint"),
    "current_price": ("Current Price", "double"),
}
COMMAND_RECORD = {
    "command": ("command", "string"),
    "date_text": ("date", "string"),
}

# The bar topic carries daily and minute records. Volume is parsed as a double to accept both 5 and 5.0.
TOPIC_RECORD = {**MINUTE_RECORD, **DAILY_RECORD}

# Versions are integer arrays compared lexicographically. The highest version identifies a bar's latest record.
VERSION_TYPE = "array<bigint>"
MIN_VERSION = -(2**63)

# Day files also store the minute bar time and the source message ID, which is the default version if none is set.
STORED_RECORD = {
    **DAILY_RECORD,
    "time_text": ("Time", "string"),
    "version": ("Version", VERSION_TYPE),
    "sequence": ("Sequence", "bigint"),
}

# Maps indicator columns to their field names in the files and documents that dashboards read.
PUBLISHED_INDICATOR_NAMES = {
    "bb_middle": "BB_middle",
    "bb_std": "BB_std",
    "bb_upper": "BB_upper",
    "bb_lower": "BB_lower",
    "rsi": "RSI",
    "sma_5": "SMA_5",
    "sma_20": "SMA_20",
    "trend": "Trend",
    "momentum": "Momentum",
}
