"""The indicator index: one document per ticker and day, stored in a Parquet table or Elasticsearch."""

from dataclasses import dataclass
from typing import Protocol
from urllib.parse import parse_qsl, urlsplit

from pyspark.sql import DataFrame, SparkSession

from candlemill.schemas import PUBLISHED_INDICATOR_NAMES
from candlemill.sources.stored_tables import Layout, StoredTable
from candlemill.workspace import checkpoint_dataframe

ELASTICSEARCH_CONNECTOR = "org.elasticsearch.spark.sql"

DOCUMENT_ID = "ticker_date"
DOCUMENT_SCHEMA = (
    "ticker_date string, ticker string, date string, open double, high double, low double, close double, "
    "volume bigint, dividends double, stock_splits double, bb_middle double, bb_std double, bb_upper double, "
    "bb_lower double, rsi double, sma_5 double, sma_20 double, trend string, momentum double"
)


class DocumentIndex(Protocol):
    def upsert(self, df: DataFrame) -> None:
        """Upsert documents by ID, leaving other documents unchanged."""


@dataclass(frozen=True)
class ElasticsearchIndex:
    """An index at ``es://host:port/name?option=value``. Requires the Elasticsearch connector on the classpath."""

    address: str

    def writer_options(self) -> dict[str, str]:
        url = urlsplit(self.address)
        return {
            "es.nodes": url.netloc,
            "es.resource": url.path.lstrip("/"),
            "es.mapping.id": DOCUMENT_ID,
            **dict(parse_qsl(url.query)),
        }

    def upsert(self, df: DataFrame) -> None:
        """Upsert documents, materializing them first because the connector's RDD execution loses observed metrics."""
        documents_df = checkpoint_dataframe(
            df.withColumnsRenamed(PUBLISHED_INDICATOR_NAMES)
        )
        documents_df.write.format(ELASTICSEARCH_CONNECTOR).options(
            **self.writer_options()
        ).mode("append").save()


def index_table(spark: SparkSession, path: str) -> StoredTable:
    """Return the Parquet-backed index. Each load writes only the documents it upserts."""
    return StoredTable(
        spark, path, DOCUMENT_SCHEMA, [DOCUMENT_ID], Layout.by_ticker("date")
    )


def open_index(spark: SparkSession, address: str) -> DocumentIndex:
    """Return an Elasticsearch index for an ``es://`` address, otherwise the Parquet table at that path."""
    return (
        ElasticsearchIndex(address)
        if address.startswith("es://")
        else index_table(spark, address)
    )
