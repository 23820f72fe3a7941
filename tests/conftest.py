"""Shared test fixtures. ``TEST_DATA_DIR`` points to the directory containing the sample market datasets."""

import os

import pytest
from pyspark.sql import SparkSession

from candlemill.session import build_session
from candlemill.sources.topics import FileTopic
from candlemill.streaming.consumer import Consumer
from tests.awkward import generate_edge_case_tables
from tests.building import write_market_tables

pytest.register_assert_rewrite("tests.comparing")


@pytest.fixture(scope="session")
def spark() -> SparkSession:
    # Use a time zone with DST to expose code that converts wall-clock times through the session time zone.
    spark_conf = {
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.session.timeZone": "America/New_York",
        "spark.driver.memory": "6g",
    }
    # Retry failed tasks, as on a cluster.
    session = build_session("candlemill-tests", "local[*, 2]", spark_conf)
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def sample_market() -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def wide_market() -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")


@pytest.fixture(scope="session")
def awkward_market(spark, tmp_path_factory) -> str:
    return write_market_tables(
        tmp_path_factory.mktemp("awkward"), **generate_edge_case_tables()
    )


@pytest.fixture(scope="session")
def empty_market(spark, tmp_path_factory) -> str:
    return write_market_tables(tmp_path_factory.mktemp("empty"))


@pytest.fixture
def consumer(tmp_path) -> Consumer:
    """Return a consumer with empty topics and stores."""
    return Consumer.under(
        str(tmp_path),
        FileTopic(f"{tmp_path}/bar_topic"),
        FileTopic(f"{tmp_path}/command_topic"),
    )
