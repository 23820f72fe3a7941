"""Micro-batch triggers and a shared helper for starting ``foreachBatch`` queries."""

from collections.abc import Callable, Mapping

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

# Keyword arguments for ``DataStreamWriter.trigger``.
Trigger = Mapping[str, bool | str]

# Process all available data, then stop.
AVAILABLE_NOW: Trigger = {"availableNow": True}

# Run indefinitely, processing new data as soon as it arrives.
ZERO_INTERVAL: Trigger = {"processingTime": "0 seconds"}


def every(seconds: float) -> Trigger:
    """Return a processing-time trigger with the given interval."""
    return {"processingTime": f"{round(seconds * 1000)} milliseconds"}


def start_foreach_batch(
    stream_df: DataFrame,
    handler: Callable[[DataFrame, int], None],
    checkpoint_location: str,
    trigger: Trigger,
) -> StreamingQuery:
    """Start a ``foreachBatch`` query. Batches can be replayed after a failure, so ``handler`` must be idempotent."""
    writer = stream_df.writeStream.outputMode("update").option(
        "checkpointLocation", checkpoint_location
    )
    return writer.foreachBatch(handler).trigger(**trigger).start()
