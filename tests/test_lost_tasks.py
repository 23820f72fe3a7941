"""Tests that jobs produce complete results after task failures and keep intermediate files on shared storage."""

from types import SimpleNamespace

import pytest
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit
from candlemill.sources.stored_tables import Layout, StoredTable
from candlemill.sources.topics import FileTopic
from candlemill.workspace import (
    SHARED_FOLDER_SETTING,
    checkpoint_dataframe,
    new_run_folder,
    shared_folder,
)
from tests.building import collect_column, read_data_files, collect_sorted_tuples


def fail_first_task_attempt(df: DataFrame) -> DataFrame:
    """Return the same rows, but fail each task's first attempt after it has emitted all of its output."""

    def inject_failure(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise OSError("The executor is gone.")

    return df.mapInArrow(inject_failure, df.schema)


def make_fake_cluster_session(conf: dict[str, str]) -> SimpleNamespace:
    return SimpleNamespace(
        conf=conf,
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )


def test_publish_is_exactly_once_and_ordered_after_task_retries(spark, tmp_path):
    messages_df = spark.range(50, numPartitions=3).select(
        col("id").cast("string").alias("message")
    )
    topic = FileTopic(f"{tmp_path}/topic")
    topic.publish(
        fail_first_task_attempt(messages_df).withColumns(
            {"headers": lit(None), "version": lit(None)}
        )
    )
    assert collect_column(topic.read(spark), "payload", "message_id") == [
        str(i).encode() for i in range(50)
    ]


def test_retried_tasks_can_reread_table_during_upsert(spark, tmp_path):
    table = StoredTable(
        spark, f"{tmp_path}/table", "ticker bigint", ["ticker"], Layout.by_ticker()
    )
    table.upsert(spark.range(10).toDF("ticker"))
    table.upsert(fail_first_task_attempt(table.read().union(spark.range(10, 20))))
    assert collect_sorted_tuples(table.read()) == [(i,) for i in range(20)]


def test_checkpoint_is_written_to_shared_folder(spark):
    folder = shared_folder(spark).removeprefix("file:")
    files_before = read_data_files(folder).keys()
    checkpointed_df = checkpoint_dataframe(
        fail_first_task_attempt(spark.range(5, numPartitions=2))
    )
    assert len(read_data_files(folder).keys() - files_before) == 2
    assert checkpointed_df.count() == 5


def test_cluster_uses_configured_shared_folder_without_local_fallback():
    session = make_fake_cluster_session(
        {SHARED_FOLDER_SETTING: "hdfs://cluster/shared/"}
    )
    assert new_run_folder(session, "job").startswith(
        "hdfs://cluster/shared/candlemill/job-"
    )
    with pytest.raises(RuntimeError, match=SHARED_FOLDER_SETTING):
        shared_folder(make_fake_cluster_session({}))
