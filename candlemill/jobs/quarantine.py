"""Validation jobs that split input into accepted and quarantined rows. Each row goes to exactly one table.

The two tables are the ``status=accepted`` and ``status=quarantined`` partitions of one output. Both are written in a
single pass over the input, so they always belong to the same run. The output path must not exist yet: earlier
quarantine output is kept for auditing and is never overwritten.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, when

from candlemill.functions.numbers import truncate_to_long
from candlemill.operators.messages import check_bar_messages, payload_bytes
from candlemill.operators.quality import with_rule_violations
from candlemill.schemas import BAR_VALUE_SCHEMA
from candlemill.sources.filesystem import read_parquet_or_empty
from candlemill.sources.tables import MESSAGE_SCHEMA, TABLE_SCHEMAS

_ACCEPTED_MESSAGE_SCHEMA = (
    "message_id bigint, sent_at timestamp_ntz, ticker string, bar_date date, time_text string, "
    f"{BAR_VALUE_SCHEMA}, current_price double"
)


def quarantine_messages(messages: DataFrame, output_path: str) -> None:
    """Write valid messages as typed bars, and quarantine the rest with their raw payload, topic position and reason."""
    is_rejected = col("reason").isNotNull()
    validated = check_bar_messages(messages).withColumns(
        {
            "volume": truncate_to_long(col("volume")),
            "payload": when(is_rejected, col("payload")),
            "payload_bytes": payload_bytes(),
        }
    )
    _write_by_status(validated.drop("readable", "date_text"), is_rejected, output_path)


def read_accepted_messages(spark: SparkSession, output_path: str) -> DataFrame:
    """Read the accepted messages as typed bars."""
    return read_parquet_or_empty(
        spark, f"{output_path}/status=accepted", _ACCEPTED_MESSAGE_SCHEMA
    )


def read_quarantined_messages(spark: SparkSession, output_path: str) -> DataFrame:
    """Read the raw quarantined messages, each with its rejection ``reason``."""
    schema = f"{MESSAGE_SCHEMA}, reason string, payload_bytes bigint"
    return read_parquet_or_empty(spark, f"{output_path}/status=quarantined", schema)


def quarantine_daily_bars(
    records: DataFrame, calendar: DataFrame, output_path: str
) -> None:
    """Write the deduplicated valid records, and quarantine the rest with their ``broken_rules`` array."""
    _write_by_status(
        with_rule_violations(records, calendar),
        col("broken_rules").isNotNull(),
        output_path,
    )


def read_accepted_bars(spark: SparkSession, output_path: str) -> DataFrame:
    """Read the daily bars that passed validation."""
    return read_parquet_or_empty(
        spark, f"{output_path}/status=accepted", TABLE_SCHEMAS["daily_bars"]
    )


def read_quarantined_bars(spark: SparkSession, output_path: str) -> DataFrame:
    """Read the quarantined daily bars with their ``broken_rules``."""
    schema = f"{TABLE_SCHEMAS['daily_bars']}, broken_rules array<string>"
    return read_parquet_or_empty(spark, f"{output_path}/status=quarantined", schema)


def _write_by_status(df: DataFrame, is_rejected: Column, output_path: str) -> None:
    with_status = df.withColumn(
        "status", when(is_rejected, "quarantined").otherwise("accepted")
    )
    with_status.write.partitionBy("status").parquet(output_path)
