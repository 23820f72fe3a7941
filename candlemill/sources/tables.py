"""Market data tables, each stored as a Parquet file or directory and read with an explicit schema."""

from pyspark.sql import DataFrame, SparkSession

from candlemill.schemas import BAR_VALUE_SCHEMA, CANDLE_SCHEMA

MESSAGE_SCHEMA = "message_id bigint, topic_partition int, topic_offset bigint, sent_at timestamp_ntz, payload binary"

TABLE_SCHEMAS = {
    "daily_bars": f"record_id bigint, ticker string, bar_date date, {BAR_VALUE_SCHEMA}, fetched_at timestamp_ntz",
    "minute_polls": (
        "record_id bigint, poll_id bigint, polled_at timestamp_ntz, ticker string, bar_start timestamp_ntz, "
        f"{CANDLE_SCHEMA}"
    ),
    "trade_ticks": (
        "trade_id bigint, ticker string, traded_at timestamp_ntz, price double, shares bigint, "
        "received_at timestamp_ntz"
    ),
    "bar_messages": MESSAGE_SCHEMA,
    "command_messages": MESSAGE_SCHEMA,
    "history_files": "file_id bigint, file_name string, file_text string",
    "archive_lines": "line_id bigint, folder string, line_text string",
    "quote_pages": "page_id bigint, url string, fetched_at timestamp_ntz, html string",
    "trading_calendar": "calendar_date date, is_session boolean, session_minutes int",
}


def table_path(data_dir: str, name: str) -> str:
    return f"{str(data_dir).rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.schema(TABLE_SCHEMAS[name]).parquet(table_path(data_dir, name))
