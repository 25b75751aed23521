import os
from collections.abc import Iterator
from dataclasses import replace
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from roadflow.session import build_session
from roadflow.settings import Settings
from tests import awkward_data
from tests.derby import embedded_database


def pytest_addoption(parser: pytest.Parser) -> None:
    parser.addoption(
        "--scale",
        default="sf0.01",
        help="the folder of TEST_DATA_DIR that serves as sample data",
    )


@pytest.fixture(scope="session", autouse=True)
def spark(tmp_path_factory: pytest.TempPathFactory) -> Iterator[SparkSession]:
    base_dir = tmp_path_factory.mktemp("spark")
    session = build_session(
        "roadflow-tests",
        {
            "spark.master": "local[*]",
            "spark.sql.shuffle.partitions": "8",
            # Use a non-UTC zone with a DST change in the data's range: results must not depend on the session zone.
            "spark.sql.session.timeZone": "Europe/Berlin",
            "spark.checkpoint.dir": str(base_dir / "shared"),
            "spark.sql.warehouse.dir": str(base_dir / "catalog"),
            "spark.driver.memory": "4g",
            "spark.driver.extraJavaOptions": "-Duser.timezone=UTC",
            "spark.sql.codegen.cache.maxEntries": "2000",
            "spark.ui.showConsoleProgress": "false",
        },
    )
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sample_dir(pytestconfig: pytest.Config) -> str:
    return str(Path(os.environ["TEST_DATA_DIR"]) / pytestconfig.getoption("scale"))


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    return awkward_data.write_dataset(
        tmp_path_factory.mktemp("awkward"), awkward_data.generate_tables()
    )


@pytest.fixture(params=["awkward_dir", "sample_dir"], ids=["awkward", "sample"])
def data_dir(request: pytest.FixtureRequest) -> str:
    """Parametrize a test over the edge-case and sample datasets."""
    return request.getfixturevalue(request.param)


@pytest.fixture
def settings(tmp_path: Path) -> Settings:
    return Settings(str(tmp_path / "data"))


@pytest.fixture
def jdbc_settings(spark: SparkSession, settings: Settings) -> Iterator[Settings]:
    """Yield settings for an embedded database whose empty serving tables have key and check constraints."""
    with embedded_database(spark) as url:
        db_settings = replace(settings, database_url=url, connections=2)
        db_settings.database(spark).create_tables()
        yield db_settings


@pytest.fixture(params=["settings", "jdbc_settings"], ids=["warehouse", "jdbc"])
def any_settings(request: pytest.FixtureRequest) -> Settings:
    """Parametrize a test over the warehouse and JDBC serving backends."""
    return request.getfixturevalue(request.param)
