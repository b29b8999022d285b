"""Fixtures for the shared Spark session and the datasets used to test queries."""

import os
from collections.abc import Callable, Iterator
from concurrent.futures import Future, ThreadPoolExecutor
from functools import cache
from pathlib import Path

import pyarrow as pa
import pytest
from hypothesis import HealthCheck, settings
from pyspark.sql import SparkSession
from sidewise.session import create_session
from sidewise.sources.locations import Location
from tests.made_up import write_edge_case_tables
from tests.support import Tables

SYNTHETIC = "made-up"
CONCURRENT_QUERIES = 5

settings.register_profile(
    "spark",
    max_examples=5,
    deadline=None,
    derandomize=True,
    database=None,
    suppress_health_check=list(HealthCheck),
)
settings.load_profile("spark")


def pytest_addoption(parser: pytest.Parser) -> None:
    parser.addoption(
        "--tables",
        action="append",
        help="check the queries on this folder of TEST_DATA_DIR, or on the 'made-up' tables",
    )


def pytest_generate_tests(metafunc: pytest.Metafunc) -> None:
    if "tables" in metafunc.fixturenames:
        marker = metafunc.definition.get_closest_marker("on_tables")
        names = (
            marker.args
            if marker
            else metafunc.config.getoption("tables") or [SYNTHETIC, "sf0.01"]
        )
        metafunc.parametrize("tables", names, indirect=True)


@pytest.fixture(scope="session", autouse=True)
def spark(tmp_path_factory: pytest.TempPathFactory) -> Iterator[SparkSession]:
    session = create_session(
        "local[*]",
        {
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
            "spark.driver.memory": "6g",
            "spark.log.level": "ERROR",
            "spark.sql.codegen.cache.maxEntries": "5000",
            "spark.sql.leafNodeDefaultParallelism": "2",
            "spark.sql.shuffle.partitions": "8",
            "spark.ui.showConsoleProgress": "false",
        },
    )
    yield session
    session.stop()


@pytest.fixture(scope="session")
def odd_tables(tmp_path_factory: pytest.TempPathFactory) -> Tables:
    folder = tmp_path_factory.mktemp(SYNTHETIC)
    write_edge_case_tables(folder)
    return Tables(folder)


@pytest.fixture(scope="session")
def tables_named(odd_tables: Tables) -> Callable[[str], Tables]:
    def load_tables(name: str) -> Tables:
        return (
            odd_tables
            if name == SYNTHETIC
            else Tables(Path(os.environ["TEST_DATA_DIR"], name))
        )

    return cache(load_tables)


@pytest.fixture
def tables(
    request: pytest.FixtureRequest, tables_named: Callable[[str], Tables]
) -> Tables:
    return tables_named(request.param)


@pytest.fixture(scope="module")
def running_queries(
    request: pytest.FixtureRequest,
    spark: SparkSession,
    tables_named: Callable[[str], Tables],
) -> Iterator[dict[tuple, Future]]:
    """Run a test module's queries concurrently, as serial execution would leave most cores idle."""

    def run_query(query: Callable, path: str) -> pa.Table:
        return query(spark, path).toArrow()

    cases = [
        item.callspec.params
        for item in request.session.items
        if item.path == request.path
    ]
    with ThreadPoolExecutor(CONCURRENT_QUERIES) as pool:
        yield {
            (query, name): pool.submit(run_query, query, tables_named(name).path)
            for query, name in dict.fromkeys(
                (case["result"], case["tables"]) for case in cases
            )
        }
        pool.shutdown(cancel_futures=True)


@pytest.fixture
def result(
    request: pytest.FixtureRequest, running_queries: dict, tables: Tables
) -> pa.Table:
    """Return the result of the test's parametrized query on ``tables``."""
    return running_queries[
        request.param, request.node.callspec.params["tables"]
    ].result()


@pytest.fixture
def folder(spark: SparkSession, tmp_path: Path) -> Location:
    return Location(spark, str(tmp_path))
