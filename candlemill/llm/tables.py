"""Readers for the corpus tables: ``documents``, ``labels``, ``benchmark`` and ``conversations``."""

from pyspark.sql import DataFrame, SparkSession

from candlemill.llm.frames import estimate_size_bytes
from candlemill.sources.tables import table_path

# Spark's minimum split size for a scan task. Tables with fewer splits than cores leave some cores idle.
_MIN_SPLIT_BYTES = 4 << 20


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, name))


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the ``documents`` table, repartitioning it if it is too small for the scan to use every core."""
    docs = read_corpus_table(spark, data_dir, "documents")
    num_cores = spark.sparkContext.defaultParallelism
    return (
        docs.repartition(num_cores, "doc_id")
        if estimate_size_bytes(docs) < num_cores * _MIN_SPLIT_BYTES
        else docs
    )
