"""Replay a recorded feed through a streaming job for backfills and test runs. Rows are passed through unchanged."""

import math
from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, lit, percentile_approx
from pyspark.sql.streaming import StreamingQuery

from candlemill.functions.times import epoch_micros
from candlemill.sources.filesystem import FileSystem
from candlemill.sources.spreading import repartition_if_few_splits
from candlemill.sources.topics import read_file_stream
from candlemill.streaming.triggers import ZERO_INTERVAL, Trigger

StreamStarter = Callable[[DataFrame, Trigger], StreamingQuery]


def replay(
    feed_df: DataFrame,
    arrival_col: str,
    input_dir: str,
    start_query: StreamStarter,
    deliveries: int = 3,
) -> None:
    """Replay ``feed_df`` in ``deliveries`` batches of roughly equal size, ordered by ``arrival_col``.

    Each batch is moved into a new directory under ``input_dir`` and becomes one micro-batch of the query started by
    ``start_query(stream, trigger)``. The query is stopped after the first batch and resumed from its checkpoint, so
    restart problems surface early in a long backfill. The staged copy of the feed is removed at the end.
    """
    spark = feed_df.sparkSession
    fs = FileSystem(spark, input_dir)
    with fs.staging_folder(input_dir) as staging_dir:
        pending_dir = f"{staging_dir}/waiting"
        source_dir = f"{staging_dir}/arrived"
        stream = read_file_stream(spark, source_dir, feed_df.schema.toDDL())
        _write_batches(feed_df, arrival_col, deliveries, pending_dir)
        batch_names = sorted(
            fs.names_in(pending_dir), key=lambda name: (len(name), name)
        )
        for run_batch_names in (batch_names[:1], batch_names[1:]):
            query = start_query(stream, ZERO_INTERVAL)
            try:
                for batch_name in run_batch_names:
                    fs.move(f"{pending_dir}/{batch_name}", f"{source_dir}/{batch_name}")
                    query.processAllAvailable()
            finally:
                query.stop()


def _write_batches(
    feed_df: DataFrame, arrival_col: str, deliveries: int, output_dir: str
) -> None:
    """Write one directory per micro-batch, each with enough files to use all cores."""
    arrival_micros = epoch_micros(col(arrival_col))
    quantiles = [i / deliveries for i in range(1, deliveries + 1)]
    row_count, upper_bounds = feed_df.agg(
        count("*"), percentile_approx(arrival_micros, quantiles, 100)
    ).first()
    batch_index = sum(
        ((arrival_micros > bound).cast("int") for bound in (upper_bounds or [])[:-1]),
        lit(0),
    )
    rows_per_file = math.ceil(
        1.25
        * row_count
        / deliveries
        / feed_df.sparkSession.sparkContext.defaultParallelism
    )
    writer = (
        repartition_if_few_splits(feed_df)
        .withColumn("delivery", batch_index)
        .write.option("maxRecordsPerFile", rows_per_file)
    )
    writer.partitionBy("delivery").parquet(output_dir, mode="append")
