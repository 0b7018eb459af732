import os
from collections.abc import Iterator
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from stallflow import Workspace, get_spark
from tests import odd_rows
from tests.support import LARGE_INPUT_CONF, Tables, spark_settings


def pytest_addoption(parser: pytest.Parser) -> None:
    parser.addoption(
        "--tables",
        help="compare the jobs on this folder of TEST_DATA_DIR, such as sf0.1",
    )
    parser.addoption(
        "--as-if-huge",
        action="store_true",
        help="take the paths for huge inputs and hot keys throughout",
    )


def sample_tables(name: str) -> Tables:
    return Tables(Path(os.environ["TEST_DATA_DIR"]) / name)


@pytest.fixture(scope="session")
def spark(
    tmp_path_factory: pytest.TempPathFactory, pytestconfig: pytest.Config
) -> SparkSession:
    """Create a non-UTC session to verify that results don't depend on the session time zone."""
    settings = {
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("checkpoints")),
        "spark.sql.session.timeZone": "America/St_Johns",
        "spark.sql.shuffle.partitions": "4",
        "spark.log.level": "OFF",
        **(LARGE_INPUT_CONF if pytestconfig.getoption("--as-if-huge", False) else {}),
    }
    return get_spark("local[4]", settings)


@pytest.fixture(scope="session")
def tables(
    spark: SparkSession,
    tmp_path_factory: pytest.TempPathFactory,
    pytestconfig: pytest.Config,
) -> Tables:
    """Return the smallest sample tables plus edge-case rows, unless ``--tables`` selects a dataset."""
    if name := pytestconfig.getoption("--tables", None):
        return sample_tables(name)
    return odd_rows.copy_with_edge_cases(
        sample_tables("sf0.001"), Tables(tmp_path_factory.mktemp("tables"))
    )


@pytest.fixture(scope="session")
def larger_tables(pytestconfig: pytest.Config) -> Tables:
    """Return sample tables large enough to evaluate models and approximate results."""
    return sample_tables(pytestconfig.getoption("--tables", None) or "sf0.01")


@pytest.fixture
def inbox(spark: SparkSession, tmp_path: Path) -> Tables:
    """Return an empty input directory for the test to populate with tables."""
    return Tables(tmp_path / "inbox")


@pytest.fixture
def workspace(spark: SparkSession, tmp_path: Path) -> Workspace:
    return Workspace(spark, str(tmp_path / "workspace"))


@pytest.fixture
def as_if_huge(spark: SparkSession) -> Iterator[None]:
    with spark_settings(
        spark, {**LARGE_INPUT_CONF, "spark.sql.autoBroadcastJoinThreshold": -1}
    ):
        yield


@pytest.fixture(params=["small", "huge"])
def either_size(request: pytest.FixtureRequest) -> None:
    """Run a test with both the small-input and large-input execution strategies."""
    if request.param == "huge":
        request.getfixturevalue("as_if_huge")
