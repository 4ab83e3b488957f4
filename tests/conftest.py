import inspect
import os
from collections.abc import Iterator
from typing import NamedTuple

import pytest
from pyspark.sql import SparkSession
from ordertide.session import build_session
from tests.awkward import make_edge_case_tables
from tests.support import LARGE_SCALE_CONF, configured, write_tables


class JobRun(NamedTuple):
    rows: list[dict]
    output_dir: str


def pytest_addoption(parser):
    parser.addoption(
        "--sample", default="sf0.001", help="folder under TEST_DATA_DIR to test on"
    )


@pytest.fixture(scope="session")
def spark(tmp_path_factory) -> SparkSession:
    session = build_session(
        "local[8]",
        {
            "spark.driver.memory": "6g",
            # Tests run thousands of tiny queries, too short to benefit from the C2 JIT compiler.
            "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
            "spark.buffer.pageSize": "1m",
            "spark.sql.artifact.isolation.enabled": "false",
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
            "spark.sql.shuffle.partitions": "3",
            # Use a time zone with DST to expose any step that shifts wall-clock times.
            "spark.sql.session.timeZone": "America/New_York",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def sample_dir(request) -> str:
    return os.path.join(
        os.environ["TEST_DATA_DIR"], request.config.getoption("--sample", "sf0.001")
    )


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory) -> str:
    return write_tables(tmp_path_factory.mktemp("awkward"), **make_edge_case_tables())


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory) -> str:
    return write_tables(tmp_path_factory.mktemp("empty"))


@pytest.fixture
def large_scale_paths(spark) -> Iterator[None]:
    with configured(spark, LARGE_SCALE_CONF):
        yield


@pytest.fixture(params=["sample", "awkward"])
def data_dir(request) -> str:
    """Provide the sample tables, then the edge-case tables with skewed keys split as they would be at scale."""
    if request.param == "awkward":
        request.getfixturevalue("large_scale_paths")
    return request.getfixturevalue(f"{request.param}_dir")
