"""Skew-tolerant joins against a lookup table with one row per key."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import xxhash64


def look_up(
    df: DataFrame, lookup_df: DataFrame, join_keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Return ``df.join(lookup_df, join_keys, how)``, planned so that a skewed key never ends up in a single task.

    Adaptive query execution (AQE) broadcasts the lookup table if it is small, and otherwise splits skewed partitions.
    Splitting requires both sides to come directly from a shuffle, but a table just aggregated by the join keys would
    skip its shuffle. Adding the keys' hash as an extra join key forces a shuffle on both sides.
    """
    left, right = (
        side.withColumn("key_hash", xxhash64(*join_keys)) for side in (df, lookup_df)
    )
    return left.join(right, ["key_hash", *join_keys], how).drop("key_hash")
