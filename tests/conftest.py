from __future__ import annotations

import os
from collections.abc import Iterator

import pytest
from pyspark.sql import SparkSession

from lendlake import Lake
from lendlake.operators import TASK_ROWS_SETTING
from lendlake.session import get_spark
from tests.support import configured


@pytest.fixture(scope="session")
def spark() -> SparkSession:
    """Create a session in a time zone far from UTC to expose any dependence on the session time zone."""
    conf = {
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.session.timeZone": "Pacific/Chatham",
        "spark.driver.memory": "4g",
        # Retain enough history to count the rows read by all jobs of an hourly run.
        "spark.ui.retainedJobs": "3000",
        "spark.ui.retainedStages": "6000",
    }
    session = get_spark("local[*]", conf)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def data_dir() -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def small_data_dir() -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")


@pytest.fixture
def lake(spark, tmp_path) -> Lake:
    """Create an empty lake at an explicit path, like a lake that persists across runs."""
    return Lake.at(spark, str(tmp_path / "lake"))


@pytest.fixture
def tiny_tasks(spark) -> Iterator[None]:
    """Lower the skew threshold to a few rows and disable adaptive coalescing of shuffle partitions."""
    with configured(
        spark,
        {
            TASK_ROWS_SETTING: "12",
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
        },
    ):
        yield
