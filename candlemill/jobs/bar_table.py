"""The stored table with one bar per ticker and day, into which all fetched bars are upserted."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, max_by, when

from candlemill.operators.versions import drop_null_keys, with_finite_numbers
from candlemill.schemas import BAR_VALUE_COLUMNS, BAR_VALUE_SCHEMA, DAILY_KEY
from candlemill.sources.stored_tables import Layout, StoredTable


def bar_table(spark: SparkSession, path: str, id_type: str = "bigint") -> StoredTable:
    """Return the bar table. ``first_load`` is the load that inserted a bar; ``last_load`` wrote its current values."""
    schema = f"ticker string, bar_date date, record_id {id_type}, {BAR_VALUE_SCHEMA}, first_load long, last_load long"
    return StoredTable(spark, path, schema, DAILY_KEY, Layout.by_ticker("bar_date"))


def merge_bars(records: DataFrame, load_number: int, table: StoredTable) -> None:
    """Upsert records with non-null keys, keeping the whole row with the highest ``record_id`` regardless of load order.

    Only stored bars matching the incoming keys are read, and only changed bars are written. Changed bars take all their
    values from the incoming records, so the stored value columns are not read.
    """
    incoming = with_finite_numbers(
        drop_null_keys(records, DAILY_KEY).select(
            *DAILY_KEY, "record_id", *BAR_VALUE_COLUMNS
        )
    )
    stored = table.matching(incoming, DAILY_KEY) if table.periods() else table.read()
    stored_ids = stored.select(
        *DAILY_KEY, "record_id", col("record_id").alias("stored_id"), "first_load"
    )
    versions = stored_ids.unionByName(incoming, allowMissingColumns=True)
    current_load = lit(load_number).cast("bigint")
    latest_bars = versions.groupBy(*DAILY_KEY).agg(
        F.max("record_id").alias("record_id"),
        F.max("stored_id").alias("stored_id"),
        *(max_by(name, "record_id").alias(name) for name in BAR_VALUE_COLUMNS),
        coalesce(F.max("first_load"), current_load).alias("first_load"),
        current_load.alias("last_load"),
    )
    table.upsert(latest_bars.where(~col("record_id").eqNullSafe(col("stored_id"))))


def load_fetches(
    records: DataFrame, load_number: int, table: StoredTable, quarantine_path: str
) -> None:
    """Merge a load of raw records into the table. Null-key records go to its partition under ``quarantine_path``."""
    null_key_records = records.where(col("ticker").isNull() | col("bar_date").isNull())
    null_key_records.write.parquet(
        f"{quarantine_path}/load={load_number}", mode="overwrite"
    )
    merge_bars(records, load_number, table)


def with_merge_outcome(stored_bars: DataFrame, load_number: int) -> DataFrame:
    """Replace the load columns with each bar's outcome for the given load: ``inserted``, ``updated`` or ``kept``."""
    outcome = (
        when(col("first_load") == load_number, "inserted")
        .when(col("last_load") == load_number, "updated")
        .otherwise("kept")
    )
    return stored_bars.withColumn("outcome", outcome).drop("first_load", "last_load")
