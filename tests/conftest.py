"""Shared fixtures for the Spark session and input data directories."""

import os

import pytest

from eventpanel.runtime import CHECKPOINT_DIR_KEY, MAX_GROUP_ROWS_KEY, build_session
from tests.awkward_tables import write_edge_case_tables
from tests.support import setting, write_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    base_dir = tmp_path_factory.mktemp("spark")
    session = build_session(
        "local[*]",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.default.parallelism": "2",
            "spark.driver.memory": "6g",
            # Limit JIT compilation, which costs more than execution on tables this small.
            "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
            "spark.sql.codegen.cache.maxEntries": "4000",
            "spark.ui.showConsoleProgress": "false",
            "spark.sql.warehouse.dir": str(base_dir / "warehouse"),
            CHECKPOINT_DIR_KEY: str(base_dir / "checkpoints"),
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


def _test_data_dir(scale_factor):
    if "TEST_DATA_DIR" not in os.environ:
        pytest.skip("set TEST_DATA_DIR to the folder that holds sf0.001 and sf0.01")
    return os.path.join(os.environ["TEST_DATA_DIR"], scale_factor)


@pytest.fixture(scope="session")
def small_dir():
    return _test_data_dir("sf0.001")


@pytest.fixture(scope="session")
def medium_dir():
    return _test_data_dir("sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory):
    return write_edge_case_tables(tmp_path_factory.mktemp("awkward"))


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("empty"))


@pytest.fixture
def tiny_tasks(spark):
    """Treat every group of more than seven rows as too large for one task."""
    with setting(spark, {MAX_GROUP_ROWS_KEY: "7"}):
        yield


@pytest.fixture(params=["in_one_task", "across_tasks"])
def either_layout(request):
    """Run a test with each group in a single task, then with all but the smallest groups distributed across tasks."""
    if request.param == "across_tasks":
        request.getfixturevalue("tiny_tasks")
