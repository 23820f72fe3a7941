"""Extract and validate quotes from stored web pages."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, posexplode, regexp_extract, translate, when

from candlemill.functions.markup import extract_element_texts
from candlemill.operators.lookups import look_up

QUOTE_CLASS = "stock-class"

# Match a ticker followed by a price with optional thousands separators. (?U) treats non-breaking spaces as whitespace.
_QUOTE_PATTERN = r"(?U)\A\s*(\S+)\s+([0-9][0-9,]*(?:\.[0-9]+)?)(?:\s|\z)"


def extract_page_elements(
    pages: DataFrame, class_name: str = QUOTE_CLASS, tag: str = "div"
) -> DataFrame:
    """Return one row per matching element, replacing ``html`` with a zero-based ``position`` and ``element_text``."""
    texts = extract_element_texts(col("html"), tag, class_name)
    elements = pages.where(col("html").isNotNull()).select(
        "*", posexplode(texts).alias("position", "element_text")
    )
    return elements.drop("html")


def extract_page_quotes(pages: DataFrame, class_name: str = QUOTE_CLASS) -> DataFrame:
    """Parse elements that start with a ticker and a price, using the page's fetch date as ``quote_date``."""
    quotes = extract_page_elements(pages, class_name).where(
        col("element_text").rlike(_QUOTE_PATTERN)
    )
    return quotes.select(
        "page_id",
        "position",
        regexp_extract("element_text", _QUOTE_PATTERN, 1).alias("ticker"),
        translate(regexp_extract("element_text", _QUOTE_PATTERN, 2), ",", "")
        .try_cast("double")
        .alias("price"),
        col("fetched_at").cast("date").alias("quote_date"),
    )


def check_quotes(quotes: DataFrame, daily_bars: DataFrame) -> DataFrame:
    """Check each price against its daily range, adding a ``status`` of ``inside``, ``outside`` or ``no_bar``."""
    low = col("low_price")
    high = col("high_price")
    ranges = daily_bars.select("ticker", col("bar_date").alias("quote_date"), low, high)
    status = (
        when(low.isNull() | high.isNull(), "no_bar")
        .when(col("price").between(low, high), "inside")
        .otherwise("outside")
    )
    return look_up(quotes, ranges, ["ticker", "quote_date"], "left").select(
        *quotes.columns, status.alias("status")
    )
