"""Shared DataFrame helpers for corpus operators: document keys, materialisation and result columns."""

import pickle
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark import Broadcast, cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, xxhash64

from candlemill.workspace import new_run_folder

# IDs may be null or duplicated, so documents use a composite key of ID and text hash.
DOCUMENT_KEY = ("doc_id", "text_hash")
MAX_BROADCAST_KEYS = 1_000_000


def text_or_empty(column: str = "text") -> Column:
    return coalesce(col(column), lit(""))


def select_keyed_texts(docs: DataFrame) -> DataFrame:
    """Select only the document key and text columns."""
    return docs.select(
        col("doc_id").cast("long"), xxhash64("text").alias("text_hash"), "text"
    )


def filter_documents_by_keys(
    docs: DataFrame,
    keys: DataFrame,
    listed: bool,
    max_broadcast_keys: int = MAX_BROADCAST_KEYS,
) -> DataFrame:
    """Return the rows of ``docs`` whose document key is in ``keys``, or is not in ``keys`` if ``listed`` is false.

    Triggers a count of the keys. If there are at most ``max_broadcast_keys``, they are broadcast to avoid shuffling text.
    """
    keys = keys.select(
        col("doc_id").alias("listed_id"), col("text_hash").alias("listed_hash")
    )
    if keys.count() <= max_broadcast_keys:
        keys = F.broadcast(keys)
    join_condition = docs["doc_id"].eqNullSafe(keys["listed_id"]) & (
        xxhash64(docs["text"]) == keys["listed_hash"]
    )
    return docs.join(keys, join_condition, "left_semi" if listed else "left_anti")


def stored(df: DataFrame, label: str) -> DataFrame:
    """Materialise ``df`` as Parquet in the shared folder. Unlike a checkpoint, this allows column pruning on read."""
    path = new_run_folder(df.sparkSession, label)
    df.write.parquet(path, compression="zstd")
    return df.sparkSession.read.schema(df.schema).parquet(path)


def estimate_size_bytes(df: DataFrame) -> int:
    """Return Spark's size estimate for ``df``: the file size for a scan, or a very large value if it is unknown."""
    return int(str(df._jdf.queryExecution().analyzed().stats().sizeInBytes()))


def get_unused_column_name(df: DataFrame, name: str) -> str:
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name += "_"
    return name


def with_struct_fields(df: DataFrame, struct_col: Column) -> DataFrame:
    """Evaluate a struct once and add its fields as columns, replacing existing columns with the same names."""
    temp_name = get_unused_column_name(df, "result")
    df = df.withColumn(temp_name, struct_col)
    return df.withColumns(
        {name: col(temp_name)[name] for name in df.schema[temp_name].dataType.names}
    ).drop(temp_name)


class _PickleByValue:
    """Wrapper that serialises a value with cloudpickle and unpickles as that value.

    Broadcasts use plain pickle, which would require the library's classes to be importable on the executors.
    """

    def __init__(self, value: object) -> None:
        self._value = value

    def __reduce__(self) -> tuple:
        return pickle.loads, (cloudpickle.dumps(self._value),)


@contextmanager
def lent(spark: SparkSession, value: object) -> Iterator[Broadcast]:
    """Broadcast a value for the actions in a ``with`` block, and destroy the broadcast on exit."""
    broadcast = spark.sparkContext.broadcast(_PickleByValue(value))
    try:
        yield broadcast
    finally:
        broadcast.destroy()
