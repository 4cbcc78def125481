import os
from collections.abc import Iterator
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from panelwise.session import build_session
from tests import made_up


def pytest_addoption(parser):
    parser.addoption(
        "--slow", action="store_true", help="also fit hundreds of real models"
    )


@pytest.fixture(scope="session")
def spark(tmp_path_factory) -> Iterator[SparkSession]:
    session = build_session(
        {
            "spark.master": "local[*]",
            "spark.driver.memory": "4g",
            # Tests run many short jobs, which do not benefit from the JVM's optimising compiler.
            "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=1g",
            "spark.sql.shuffle.partitions": "4",
            # AQE would coalesce small inputs into one partition, hiding partition-boundary bugs.
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
            "spark.ui.showConsoleProgress": "false",
        }
    )
    session.sparkContext.setLogLevel("ERROR")
    if session.sparkContext.getCheckpointDir() is None:
        session.sparkContext.setCheckpointDir(
            str(tmp_path_factory.mktemp("checkpoints"))
        )
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root() -> Path:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def tiny(data_root) -> str:
    return str(data_root / "sf0.001")


@pytest.fixture(scope="session")
def small(data_root) -> str:
    return str(data_root / "sf0.01")


@pytest.fixture(scope="session")
def awkward(tmp_path_factory) -> str:
    return made_up.write_tables(
        tmp_path_factory.mktemp("awkward"), made_up.generate_edge_case_tables()
    )


@pytest.fixture(scope="session")
def learnable(tmp_path_factory) -> str:
    return made_up.write_tables(
        tmp_path_factory.mktemp("learnable"), made_up.generate_learnable_tables()
    )


@pytest.fixture(scope="session")
def empty(tmp_path_factory) -> str:
    return made_up.write_tables(tmp_path_factory.mktemp("empty"), {})
