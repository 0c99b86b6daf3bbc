import os
from collections.abc import Iterator

import pytest
from pyspark.sql import SparkSession

from stintwise.operators.groups import MAX_GROUP_ROWS_SETTING
from stintwise.session import build_session, override_settings
from stintwise.workspace import CHECKPOINT_SETTING
from tests.builders import write_tables
from tests.odd_tables import generate_edge_case_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory) -> Iterator[SparkSession]:
    settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "4g",
        "spark.ui.showConsoleProgress": "false",
    }
    session = build_session("local[*]", settings)
    session.sparkContext.setLogLevel("ERROR")
    if session.conf.get(CHECKPOINT_SETTING, None) is None:
        session.sparkContext.setCheckpointDir(str(tmp_path_factory.mktemp("shared")))
    yield session
    session.stop()


@pytest.fixture(scope="session")
def samples_dir() -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def tiny_dir(samples_dir) -> str:
    return os.path.join(samples_dir, "sf0.001")


@pytest.fixture(scope="session")
def small_dir(samples_dir) -> str:
    return os.path.join(samples_dir, "sf0.01")


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory) -> str:
    """Return a directory of small edge-case tables with many nulls, ties, duplicates and malformed strings."""
    return write_tables(
        tmp_path_factory.mktemp("odd"), **generate_edge_case_tables(seed=7)
    )


@pytest.fixture
def output_dir(tmp_path) -> str:
    return str(tmp_path / "output")


@pytest.fixture
def group_limit(spark):
    """Return a context manager factory under which groups above `max_rows` are oversized and span partitions."""

    def override_group_limit(max_rows: int):
        settings = {
            MAX_GROUP_ROWS_SETTING: str(max_rows),
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
        }
        return override_settings(spark, settings)

    return override_group_limit


@pytest.fixture
def two_partitions(spark) -> Iterator[None]:
    """Use two shuffle partitions, since opening a state store per partition dominates small streaming tests."""
    with override_settings(spark, {"spark.sql.shuffle.partitions": "2"}):
        yield
