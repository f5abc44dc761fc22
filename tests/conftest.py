from __future__ import annotations

from collections.abc import Iterator

import pytest
from pyspark.sql import SparkSession

from halfstar.session import build_session, settings
from halfstar.sources.tables import SCHEMAS
from tests.awkward import make_edge_case_tables
from tests.support import LARGE_SCALE_CONF, append_rows, sample_dir


def pytest_addoption(parser: pytest.Parser) -> None:
    parser.addoption(
        "--all-inputs",
        action="store_true",
        help="also run every job on the sample tables, on empty ones, and as if they were huge",
    )


def pytest_generate_tests(metafunc: pytest.Metafunc) -> None:
    if "data_dir" in metafunc.fixturenames:
        extra_inputs = (
            ["sample", "empty", "as_if_huge"]
            if metafunc.config.getoption("all_inputs")
            else []
        )
        metafunc.parametrize("data_dir", ["awkward", *extra_inputs], indirect=True)


@pytest.fixture(scope="session")
def spark() -> Iterator[SparkSession]:
    options = {"spark.driver.memory": "4g", "spark.ui.showConsoleProgress": "false"}
    session = build_session(8, options)
    session.sparkContext.setLogLevel("ERROR")
    # Results must not depend on the session time zone, so test with a large UTC offset.
    session.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    folder = tmp_path_factory.mktemp("awkward")
    for table, rows in make_edge_case_tables().items():
        append_rows(folder, table, rows[::2])
        append_rows(folder, table, rows[1::2])
    return str(folder)


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    folder = tmp_path_factory.mktemp("empty")
    for table in SCHEMAS:
        append_rows(folder, table, [])
    return str(folder)


@pytest.fixture
def data_dir(request: pytest.FixtureRequest, spark: SparkSession) -> Iterator[str]:
    """Yield a directory containing all input tables, parametrized over the selected datasets."""
    if request.param == "sample":
        yield sample_dir("sf0.001")
    elif request.param == "as_if_huge":
        with settings(spark, LARGE_SCALE_CONF):
            yield request.getfixturevalue("awkward_dir")
    else:
        yield request.getfixturevalue(f"{request.param}_dir")


@pytest.fixture(params=["as_is", "as_if_huge"])
def either_route(request: pytest.FixtureRequest, spark: SparkSession) -> Iterator[None]:
    """Run a test twice, covering the code paths for small tables and for large, skewed tables."""
    with settings(spark, LARGE_SCALE_CONF if request.param == "as_if_huge" else {}):
        yield
