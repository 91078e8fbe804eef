import os
from collections.abc import Iterator

import pytest
from pyspark import SparkConf
from pyspark.sql import SparkSession

from tests.support import Tables

# "odd" is a larger variant of "sf0.001" with extra nulls, duplicate rows and duplicate keys.
DEFAULT_TABLE_SETS = ["sf0.001", "odd"]


def pytest_addoption(parser: pytest.Parser) -> None:
    parser.addoption(
        "--tables",
        action="append",
        help="a folder under TEST_DATA_DIR to run the jobs on; may be given several times",
    )


def pytest_generate_tests(metafunc: pytest.Metafunc) -> None:
    if "tables" in metafunc.fixturenames:
        table_sets = metafunc.config.getoption("--tables") or DEFAULT_TABLE_SETS
        metafunc.parametrize("tables", table_sets, indirect=True, scope="session")


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> Iterator[SparkSession]:
    session = (
        SparkSession.builder.master("local[*]")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.driver.memory", "4g")
        .config("spark.python.sql.dataFrameDebugging.enabled", "false")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("OFF")
    if not SparkConf().contains("spark.checkpoint.dir"):
        session.sparkContext.setCheckpointDir(
            str(tmp_path_factory.mktemp("checkpoints"))
        )
    yield session
    session.stop()


@pytest.fixture(scope="session")
def tables(request: pytest.FixtureRequest, spark: SparkSession) -> Tables:
    data_dir = os.path.join(os.environ["TEST_DATA_DIR"], request.param)
    if request.param == "odd" and not os.path.isdir(data_dir):
        pytest.skip("TEST_DATA_DIR has no folder of odd tables")
    return Tables(spark, data_dir)


@pytest.fixture(scope="session")
def small_tables(spark: SparkSession) -> Tables:
    """The smallest tables, for tests of behavior that does not depend on the data."""
    return Tables(spark, os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001"))


@pytest.fixture(scope="session")
def medium_tables(spark: SparkSession) -> Tables:
    """Tables with enough rows to train a multilayer neural network."""
    return Tables(spark, os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01"))


@pytest.fixture
def folder(tmp_path) -> str:
    """The path of an output directory that does not exist yet."""
    return str(tmp_path / "out")
