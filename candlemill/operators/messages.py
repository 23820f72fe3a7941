"""Parse and build messages for the bar and command topics."""

from collections.abc import Sequence
from datetime import date
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat_ws,
    create_map,
    date_add,
    is_variant_null,
    isnotnull,
    lit,
    max_by,
    octet_length,
    struct,
    to_json,
    trim,
    try_validate_utf8,
    when,
)

from candlemill.functions.json_records import (
    RecordFormat,
    json_string,
    only,
    to_record,
    with_object_fields,
)
from candlemill.functions.times import (
    format_time,
    date_to_folder,
    format_date,
    is_valid_time,
    parse_command_date,
    parse_iso_date,
)
from candlemill.operators.lookups import look_up
from candlemill.operators.versions import drop_null_keys, with_finite_numbers
from candlemill.schemas import (
    CANDLE_COLUMNS,
    COMMAND_RECORD,
    DAILY_RECORD,
    MINUTE_KEY,
    MINUTE_RECORD,
    TOPIC_RECORD,
    VERSION_TYPE,
)

MERGE_COMMAND = "merge"


def parse_bar_messages(
    messages: DataFrame, columns: Sequence[str] = tuple(TOPIC_RECORD)
) -> DataFrame:
    """Add ``readable``, the payload fields and ``bar_date``, which is null unless ``Date`` is a valid ``yyyy-MM-dd``.

    Malformed messages are kept and never raise. Selecting fewer ``columns`` makes parsing cheaper. Supports streaming.
    """
    parsed = with_object_fields(
        messages, decode_payload(), only(TOPIC_RECORD, "date_text", *columns)
    )
    return parsed.withColumn("bar_date", parse_iso_date(col("date_text")))


def decode_payload() -> Column:
    """Decode the payload as UTF-8, returning null if the encoding is invalid."""
    return try_validate_utf8(col("payload").cast("string"))


def payload_bytes() -> Column:
    """Return the payload size in bytes, or 0 for a null payload."""
    return coalesce(octet_length("payload"), lit(0)).cast("bigint")


def _rejection_reason() -> Column:
    """Return the first validation failure for a parsed bar message, or null if it is valid."""
    return (
        when(payload_bytes() == 0, "empty")
        .when(~col("readable"), "unreadable")
        .when(coalesce(trim("ticker"), lit("")) == "", "no_ticker")
        .when(col("bar_date").isNull(), "bad_date")
        .when(
            col("has_time") & ~is_valid_time(coalesce("time_text", lit(""))), "bad_time"
        )
        .when(
            reduce(or_, (col(name).isNull() for name in CANDLE_COLUMNS)), "bad_number"
        )
    )


def check_bar_messages(messages: DataFrame) -> DataFrame:
    """Parse and validate bar messages, adding a rejection ``reason`` that is null for valid messages."""
    parsed = with_object_fields(
        messages, decode_payload(), {**TOPIC_RECORD, "time_text": ("Time", "variant")}
    )
    normalised = parsed.withColumns(
        {
            "bar_date": parse_iso_date(col("date_text")),
            "time_text": json_string(col("time_text")),
            "has_time": isnotnull("time_text") & ~is_variant_null("time_text"),
        }
    )
    return normalised.withColumn("reason", _rejection_reason()).drop("has_time")


def parse_commands(messages: DataFrame) -> DataFrame:
    """Add each command's fields, ``merge_date``, ``folder`` and a ``status`` of ``ok`` or the rejection reason."""
    parsed = with_object_fields(messages, decode_payload(), COMMAND_RECORD)
    commands = parsed.withColumn("merge_date", parse_command_date(col("date_text")))
    status = (
        when(~col("readable"), "unreadable")
        .when(~col("command").eqNullSafe(MERGE_COMMAND), "not_merge")
        .when(col("merge_date").isNull(), "bad_date")
        .otherwise("ok")
    )
    return commands.withColumns(
        {"folder": date_to_folder(col("merge_date")), "status": status}
    ).drop("readable")


def get_latest_merge_commands(messages: DataFrame) -> DataFrame:
    """Return the timestamp of the latest valid merge command for each ``bar_date``."""
    valid = parse_commands(messages).where(col("status") == "ok")
    return valid.groupBy(col("merge_date").alias("bar_date")).agg(
        F.max("sent_at").alias("last_command_at")
    )


def message_version(messages: DataFrame) -> Column:
    """Return the message ordering key: the topic-assigned ``version``, falling back to the message id."""
    fallback_version = array("message_id")
    return (
        coalesce("version", fallback_version)
        if "version" in messages.columns
        else fallback_version
    )


def build_history_messages(records: DataFrame) -> DataFrame:
    """Build one message per history record, including invalid ones, versioned by file id and position in the file."""
    return _build_messages(
        records,
        DAILY_RECORD,
        key=["ticker", "date_text"],
        version=["file_id", "position"],
    )


def build_minute_messages(polls: DataFrame) -> DataFrame:
    """Build one message per polled bar, with ``current_price`` set to the ticker's latest close in that poll."""
    poll_key = ["poll_id", "ticker"]
    bar_start = col("bar_start")
    bars = with_finite_numbers(drop_null_keys(polls, MINUTE_KEY).drop("polled_at"))
    prices = bars.groupBy(*poll_key).agg(
        max_by("close_price", struct("bar_start", "record_id")).alias("current_price")
    )
    enriched = look_up(bars.distinct(), prices, poll_key)
    records = enriched.withColumns(
        {"date_text": format_date(bar_start), "time_text": format_time(bar_start)}
    )
    return _build_messages(
        records,
        MINUTE_RECORD,
        key=["ticker", "date_text", "time_text"],
        version=["record_id", "poll_id"],
    )


def build_merge_commands(
    spark: SparkSession, start_date: date, end_date: date
) -> DataFrame:
    """Build one merge command per calendar day from ``start_date`` to ``end_date``, inclusive."""
    merge_date = date_add(lit(start_date), col("id").cast("int"))
    day_offsets = spark.range(
        0, max((end_date - start_date).days + 1, 0), numPartitions=1
    )
    commands = day_offsets.select(
        lit(MERGE_COMMAND).alias("command"), format_date(merge_date).alias("date_text")
    )
    return _build_messages(commands, COMMAND_RECORD, key=["date_text"], version=[])


def _build_messages(
    df: DataFrame,
    record_format: RecordFormat,
    key: Sequence[str],
    version: Sequence[str],
) -> DataFrame:
    """Serialise rows as keyed JSON messages. The ``version`` columns are also included as headers."""
    header_entries = (
        expr for name in version for expr in (lit(name), col(name).cast("string"))
    )
    return df.select(
        concat_ws("_", *key).alias("key"),
        to_json(to_record(record_format)).alias("message"),
        create_map(*header_entries).alias("headers"),
        array(*version).cast(VERSION_TYPE).alias("version"),
    )
