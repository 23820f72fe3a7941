"""Repartitioning helpers for inputs with too few splits to use all cores.

Text compresses so well that a file too small to be split can still take minutes to parse.
"""

from pyspark.sql import DataFrame


def has_few_splits(df: DataFrame) -> bool:
    """Return whether scanning ``df`` would leave at least half of the cores idle."""
    return (
        2 * df.rdd.getNumPartitions() <= df.sparkSession.sparkContext.defaultParallelism
    )


def repartition_if_few_splits(df: DataFrame) -> DataFrame:
    """Repartition ``df`` by the ID in its first column if it has few splits; otherwise return it unchanged."""
    if not has_few_splits(df):
        return df
    return df.repartition(
        df.sparkSession.sparkContext.defaultParallelism, df.columns[0]
    )
