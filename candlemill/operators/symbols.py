"""Catalogue the symbols in each feed and detect histories fragmented by inconsistent ticker spellings."""

import string
import unicodedata
from collections.abc import Mapping
from functools import reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_max,
    array_min,
    arrow_udf,
    col,
    collect_list,
    count,
    flatten,
    lit,
    size,
    translate,
    trim,
    when,
)


def normalize_ticker(ticker: Column) -> Column:
    """Normalize a ticker to Unicode NFKC, trim surrounding spaces and uppercase ASCII letters."""

    @arrow_udf("string")
    def normalize_nfkc(tickers: pa.Array) -> pa.Array:
        encoded = tickers.dictionary_encode()
        normalized_values = [
            unicodedata.normalize("NFKC", text)
            for text in encoded.dictionary.to_pylist()
        ]
        return pa.array(normalized_values, pa.string()).take(encoded.indices)

    return translate(
        trim(normalize_nfkc(ticker)), string.ascii_lowercase, string.ascii_uppercase
    )


def build_symbol_catalogue(feeds: Mapping[str, DataFrame]) -> DataFrame:
    """Summarize record counts, spelling variants and date coverage per symbol and feed.

    Each feed must have a ``record`` ID, a ``ticker`` and a ``day``. ``misspelt_days`` counts the days on which no
    record uses the canonical spelling, so filtering by the exact symbol would leave a gap. Records are
    pre-aggregated by ticker and day before normalization.
    """
    daily_counts = (
        df.dropna().distinct().groupBy(lit(feed).alias("feed"), "ticker", "day").count()
        for feed, df in feeds.items()
    )
    spellings_df = (
        reduce(DataFrame.union, daily_counts)
        .groupBy("feed", "ticker")
        .agg(F.sum("count").alias("records"), collect_list("day").alias("days"))
    )
    symbols_df = spellings_df.withColumn(
        "symbol", normalize_ticker(col("ticker"))
    ).where(col("symbol") != "")
    days = array_distinct(flatten(collect_list("days")))
    canonical_day_count = F.max(
        when(col("ticker") == col("symbol"), size("days")).otherwise(0)
    )
    return symbols_df.groupBy("symbol", "feed").agg(
        F.sum("records").alias("records"),
        count("*").alias("spellings"),
        size(days).cast("bigint").alias("days"),
        array_min(days).alias("first_date"),
        array_max(days).alias("last_date"),
        (size(days) - canonical_day_count).cast("bigint").alias("misspelt_days"),
    )
