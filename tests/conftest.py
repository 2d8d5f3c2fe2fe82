from __future__ import annotations

import os
from collections.abc import Iterator
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from gradelake.session import build_session

BROADCAST_THRESHOLD = "spark.sql.autoBroadcastJoinThreshold"


@pytest.fixture(scope="session")
def spark(tmp_path_factory) -> Iterator[SparkSession]:
    base_dir = tmp_path_factory.mktemp("spark")
    spark_conf = {
        "spark.checkpoint.dir": str(base_dir / "checkpoints"),
        "spark.sql.warehouse.dir": str(base_dir / "warehouse"),
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "6g",
        "spark.ui.showConsoleProgress": "false",
    }
    session = build_session("gradelake-tests", "local[*]", spark_conf)
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_dir() -> Path:
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture
def nothing_is_small(spark) -> Iterator[None]:
    """Disable automatic broadcast joins so every operator takes its large-table code path."""
    spark.conf.set(BROADCAST_THRESHOLD, "-1")
    yield
    spark.conf.unset(BROADCAST_THRESHOLD)


@pytest.fixture(params=["small", "large"])
def either_size(request) -> None:
    """Run a test on both the small-table and large-table code paths."""
    if request.param == "large":
        request.getfixturevalue("nothing_is_small")
