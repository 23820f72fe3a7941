"""Builders for small test inputs. All tickers, prices and messages are synthetic."""

import json
import os
from collections.abc import Iterable, Mapping, Sequence
from datetime import date, datetime, timedelta
from itertools import accumulate
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from candlemill.sources.tables import TABLE_SCHEMAS, table_path
from candlemill.streaming.consumer import Consumer
from candlemill.streaming.triggers import AVAILABLE_NOW

FIRST_DAY = date(2024, 1, 1)
MARKET_OPEN = datetime(2024, 12, 16, 9, 30)


def day(offset: int) -> date:
    return FIRST_DAY + timedelta(days=offset)


def moment(seconds: float) -> datetime:
    return MARKET_OPEN + timedelta(seconds=seconds)


def make_arrow_table(name: str, rows: Iterable[Mapping]) -> pa.Table:
    return pa.Table.from_pylist(
        list(rows), to_arrow_schema(StructType.fromDDL(TABLE_SCHEMAS[name]))
    )


def table(spark: SparkSession, name: str, rows: Iterable[Mapping]) -> DataFrame:
    """Create a DataFrame with the named market table's schema. Omitted columns are null."""
    return spark.createDataFrame(make_arrow_table(name, rows), TABLE_SCHEMAS[name])


def write_market_tables(folder: Path, **tables: Iterable[Mapping]) -> str:
    """Write all market tables to ``folder`` and return its path. Omitted tables are written empty."""
    for name in TABLE_SCHEMAS:
        pq.write_table(
            make_arrow_table(name, tables.get(name, [])), table_path(str(folder), name)
        )
    return str(folder)


def closes(spark: SparkSession, **histories: Sequence[float | None]) -> DataFrame:
    """Create close-only daily bars for each ticker, on consecutive days starting at ``FIRST_DAY``."""
    bars = (
        {"ticker": ticker, "bar_date": day(offset), "close_price": close}
        for ticker, history in histories.items()
        for offset, close in enumerate(history)
    )
    return table(
        spark,
        "daily_bars",
        ({**bar, "record_id": record_id} for record_id, bar in enumerate(bars)),
    )


def prices_from_returns(returns: Iterable[float]) -> list[float]:
    """Compound percentage returns into closing prices, starting at 100."""
    return list(
        accumulate(
            returns,
            lambda close, pct_return: close * (1 + pct_return / 100),
            initial=100.0,
        )
    )


def make_trade_ticks(
    spark: SparkSession, *trades: tuple[int, float, float, int]
) -> DataFrame:
    """Create trades for ticker A from (trade ID, seconds after market open, price, shares) tuples."""
    rows = (
        {
            "trade_id": trade_id,
            "ticker": "A",
            "traded_at": moment(seconds),
            "price": price,
            "shares": shares,
        }
        for trade_id, seconds, price, shares in trades
    )
    return table(spark, "trade_ticks", rows)


def record(ticker: str, date_text: str, close: float, **overrides) -> dict:
    """Build a daily record with all OHLC prices set to ``close``."""
    prices = dict.fromkeys(["Open", "High", "Low", "Close"], close)
    return {"Ticker": ticker, "Date": date_text, **prices, "Volume": 100, **overrides}


def write_history(
    folder: Path,
    ticker: str,
    records: Sequence[Mapping] | str,
    mtime: float | None = None,
) -> None:
    """Write a standalone history file for ``ticker`` from records or raw text."""
    path = folder / f"{ticker}_stock_data.json"
    folder.mkdir(parents=True, exist_ok=True)
    path.write_text(
        records if isinstance(records, str) else json.dumps(records, indent=4)
    )
    if mtime:
        os.utime(path, (mtime, mtime))


def fetches(
    spark: SparkSession, *bars: tuple[int, str | None, int, float | None]
) -> DataFrame:
    """Create raw daily bars from (record ID, ticker, day offset, close) tuples."""
    rows = (
        {
            "record_id": record_id,
            "ticker": ticker,
            "bar_date": day(offset),
            "close_price": close,
        }
        for record_id, ticker, offset, close in bars
    )
    return table(spark, "daily_bars", rows)


def merge_command(date_text: str) -> dict:
    return {"command": "merge", "date": date_text}


def messages(
    spark: SparkSession, *payloads: dict | bytes | None, first_id: int = 0
) -> DataFrame:
    """Create topic messages with timestamps one second apart."""
    rows = (
        {
            "message_id": offset,
            "topic_partition": 0,
            "topic_offset": offset,
            "sent_at": moment(offset),
            "payload": (
                json.dumps(payload).encode() if isinstance(payload, dict) else payload
            ),
        }
        for offset, payload in enumerate(payloads, start=first_id)
    )
    return table(spark, "bar_messages", rows)


def publish_and_ingest(
    spark: SparkSession,
    consumer: Consumer,
    *payloads: dict | bytes | None,
    first_id: int = 0,
) -> StreamingQuery:
    """Publish messages to the bar topic and run the ingest query until all available data is processed."""
    consumer.bars.receive(messages(spark, *payloads, first_id=first_id).coalesce(1))
    query = consumer.start_ingest(spark, AVAILABLE_NOW)
    query.awaitTermination()
    return query


def collect_column(df: DataFrame, column: str, order_by: str = "bar_date") -> list:
    return [row[column] for row in df.orderBy(order_by).collect()]


def collect_sorted_tuples(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the given columns (all by default) as sorted tuples."""
    selected_df = df.select(*(columns or df.columns))
    return [tuple(row) for row in selected_df.orderBy(*selected_df.columns).collect()]


def read_data_files(folder: Path | str) -> dict[str, bytes]:
    """Return the contents of all files under ``folder`` that are visible to Spark readers, keyed by relative path."""
    paths = (
        path.relative_to(folder) for path in Path(folder).rglob("*") if path.is_file()
    )
    visible_paths = (
        path
        for path in paths
        if not any(part.startswith(("_", ".")) for part in path.parts)
    )
    return {str(path): (folder / path).read_bytes() for path in sorted(visible_paths)}


def read_json_lines(folder: Path | str) -> list[dict]:
    """Read the records from the JSON Lines files under ``folder``, in file and line order."""
    return [
        json.loads(line)
        for content in read_data_files(folder).values()
        for line in content.splitlines()
    ]
