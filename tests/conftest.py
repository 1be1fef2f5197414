"""Shared Spark session and sample data fixtures."""

import os
from functools import cache

import pytest

from patronmap.session import build_session
from tests import compare

# The suite runs thousands of tiny jobs, which finish faster without the JVM's optimising compiler.
JVM_OPTIONS = (
    "-XX:+UseParallelGC -XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m"
)


def pytest_addoption(parser):
    parser.addoption(
        "--scale",
        default="sf0.001",
        help="the folder of TEST_DATA_DIR on which queries are checked",
    )


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session(
        "local[*]",
        {
            "spark.driver.memory": "4g",
            "spark.driver.extraJavaOptions": JVM_OPTIONS,
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
            # Results must not depend on the session time zone, so test with a large UTC offset.
            "spark.sql.session.timeZone": "Pacific/Auckland",
            "spark.ui.showConsoleProgress": "false",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_dir(request):
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return os.path.join(
        os.environ["TEST_DATA_DIR"], request.config.getoption("--scale", "sf0.001")
    )


@pytest.fixture(scope="session")
def result(spark, data_dir):
    """Provide a cached function that runs a Spark query on the sample data and returns a pandas DataFrame."""
    return cache(
        lambda query: compare.to_pandas_by_key(
            compare.run_query(query, spark, data_dir)
        )
    )


@pytest.fixture(scope="session")
def stated(data_dir):
    """Provide a cached function that runs reference SQL on the sample data and returns a pandas DataFrame."""
    return cache(
        lambda name: compare.to_pandas_by_key(compare.run_sql_statement(name, data_dir))
    )


@pytest.fixture(scope="session")
def stored_map(data_dir):
    """Return the sample embedding's customer ids and coordinates, sorted by id and excluding rows with nulls."""
    points = compare.to_pandas_by_key(
        compare.read_table("customer_points", data_dir)
    ).dropna()
    return (
        points.customer_id.to_numpy(),
        points[["embedding_x", "embedding_y"]].to_numpy(),
    )
