"""Shared Spark session and dataset fixtures."""

from __future__ import annotations

import os
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from tests import datasets
from tillroll.schema import TABLES
from tillroll.session import start_session
from tillroll.sources.database import RANGE_ROWS_CONF, Database, WorkingCopy
from tillroll.streaming.state import REWRITE_BYTES_CONF


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> SparkSession:
    spark_dir = tmp_path_factory.mktemp("spark")
    # The tests run thousands of jobs, all too short to benefit from the optimising JIT compiler.
    fast_startup_options = (
        "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC"
    )
    derby_log_option = f"-Dderby.stream.error.file={spark_dir / 'derby.log'}"
    session = start_session(
        {
            "spark.master": "local[*]",
            "spark.driver.memory": "4g",
            "spark.driver.extraJavaOptions": f"{fast_startup_options} {derby_log_option}",
            "spark.sql.shuffle.partitions": "8",
            # Use a time zone with daylight saving to expose time-zone-dependent results.
            "spark.sql.session.timeZone": "America/New_York",
            "spark.sql.warehouse.dir": str(spark_dir / "warehouse"),
            "spark.sql.ui.retainedExecutions": "10",
        }
    )
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def large_spark(spark: SparkSession) -> SparkSession:
    """A session with small-data optimisations disabled, to exercise cluster-scale code paths."""
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    session.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "8k")
    session.conf.set("spark.sql.adaptive.coalescePartitions.minPartitionSize", "1")
    session.conf.set(REWRITE_BYTES_CONF, 0)
    session.conf.set(RANGE_ROWS_CONF, 5000)
    return session


@pytest.fixture(scope="session")
def small_data() -> Path:
    return Path(os.environ["TEST_DATA_DIR"], "sf0.001")


@pytest.fixture(scope="session")
def medium_data() -> Path:
    return Path(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def large_data() -> Path:
    return Path(os.environ["TEST_DATA_DIR"], "sf0.1")


@pytest.fixture(scope="session")
def tidy_data(tmp_path_factory: pytest.TempPathFactory) -> Path:
    return datasets.write(tmp_path_factory.mktemp("tidy"), datasets.CLEAN_DATA)


@pytest.fixture(scope="session")
def empty_data(tmp_path_factory: pytest.TempPathFactory) -> Path:
    return datasets.write(tmp_path_factory.mktemp("empty"), {})


@pytest.fixture(scope="session")
def awkward_data(tmp_path_factory: pytest.TempPathFactory) -> Path:
    return datasets.write(
        tmp_path_factory.mktemp("awkward"), datasets.EdgeCaseGenerator(seed=1).tables()
    )


@pytest.fixture(scope="session")
def skewed_data(tmp_path_factory: pytest.TempPathFactory) -> Path:
    tables = datasets.EdgeCaseGenerator(seed=2, size=12_000, hot_share=1 / 3).tables()
    return datasets.write(tmp_path_factory.mktemp("skewed"), tables)


@pytest.fixture
def data(request: pytest.FixtureRequest) -> Path:
    """The dataset selected by an indirect parameter, such as ``awkward``."""
    return request.getfixturevalue(f"{request.param}_data")


@pytest.fixture
def session(request: pytest.FixtureRequest) -> SparkSession:
    """The session for ``data``, with automatic broadcast joins disabled for the skewed dataset."""
    is_skewed = request.node.callspec.params["data"] == "skewed"
    return request.getfixturevalue("large_spark" if is_skewed else "spark")


@pytest.fixture
def database(spark: SparkSession, tidy_data: Path) -> Database:
    """An isolated database loaded with the clean dataset."""
    return Database(spark, WorkingCopy(spark, tidy_data, TABLES).name)
