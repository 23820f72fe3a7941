"""Strict date parsing and wall-clock arithmetic.

Timestamps are exchange-local with no time zone. ``date_trunc`` and ``date_format`` would convert them through the
session time zone and shift times in the daylight saving gap, so neither is used on timestamps here.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    concat,
    expr,
    lit,
    lpad,
    make_dt_interval,
    replace,
    substring_index,
    translate,
    when,
)

MICROS_PER_SECOND = 1_000_000

_ISO_DATE_PATTERN = r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}\z"
_COMMAND_DATE_PATTERN = r"\A(?!0000)[0-9]{4}([-/])[0-9]{1,2}\1[0-9]{1,2}\z"
_TIME_PATTERN = r"\A([01][0-9]|2[0-3]):[0-5][0-9]\z"


def parse_iso_date(text: Column) -> Column:
    """Parse a date in strict ``yyyy-MM-dd`` format, returning null if invalid."""
    return when(text.rlike(_ISO_DATE_PATTERN), text.try_cast("date"))


def parse_command_date(text: Column) -> Column:
    """Parse a ``yyyy-M-d`` or ``yyyy/M/d`` date with optional zero padding, returning null if invalid."""
    return when(
        text.rlike(_COMMAND_DATE_PATTERN), translate(text, "/", "-").try_cast("date")
    )


def is_valid_time(text: Column) -> Column:
    """Check whether the text is exactly ``HH:mm``, from 00:00 to 23:59."""
    return text.rlike(_TIME_PATTERN)


def format_date(timestamp: Column) -> Column:
    """Format a date or timestamp as ``yyyy-MM-dd``."""
    return timestamp.cast("date").cast("string")


def format_month(timestamp: Column) -> Column:
    """Format a date or timestamp as ``yyyy-MM``."""
    return substring_index(format_date(timestamp), "-", 2)


def date_to_folder(day: Column) -> Column:
    """Format a date as a ``yyyy/MM/dd`` folder name."""
    return replace(format_date(day), lit("-"), lit("/"))


def folder_to_date(folder: Column) -> Column:
    """Parse a ``yyyy/MM/dd`` folder name into a date."""
    return parse_iso_date(replace(folder, lit("/"), lit("-")))


def format_time(timestamp: Column) -> Column:
    """Format the time of day as ``HH:mm``."""
    hour, minute = (
        lpad(extract(timestamp).cast("string"), 2, "0")
        for extract in (F.hour, F.minute)
    )
    return concat(hour, lit(":"), minute)


def minutes(count: Column | int) -> Column:
    """Return an interval of ``count`` minutes."""
    return make_dt_interval(mins=lit(1)) * count


def floor_minutes(timestamp: Column, bucket_minutes: Column | int = 1) -> Column:
    """Round a timestamp down to a multiple of ``bucket_minutes`` minutes since midnight."""
    minute_of_day = F.hour(timestamp) * 60 + F.minute(timestamp)
    return timestamp.cast("date").cast("timestamp_ntz") + minutes(
        minute_of_day - minute_of_day % bucket_minutes
    )


def epoch_micros(timestamp: Column) -> Column:
    """Return wall-clock microseconds since 1970-01-01 00:00:00."""
    elapsed = timestamp - expr("TIMESTAMP_NTZ '1970-01-01 00:00:00'")
    return call_function("div", elapsed, expr("INTERVAL '0.000001' SECOND"))
