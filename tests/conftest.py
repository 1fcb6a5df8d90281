"""Fixtures: a Spark session, an empty warehouse for each test, and a relational database."""

from __future__ import annotations

import os
from collections.abc import Callable, Iterator
from uuid import uuid4

import pytest
from pyspark.sql import SparkSession

from tableferry import Warehouse
from tableferry.session import build_session

pytest.register_assert_rewrite("tests.support")

TEST_SETTINGS = {
    # Allow two attempts per task so that task failures can be tested.
    "spark.master": "local[4,2]",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.shuffle.partitions": "4",
    "spark.sql.sources.parallelPartitionDiscovery.threshold": "100000",
    # On tiny tables, code generation costs far more than it saves.
    "spark.sql.codegen.wholeStage": "false",
    "spark.sql.codegen.factoryMode": "NO_CODEGEN",
    # Use a large UTC offset with daylight saving time to expose time zone bugs.
    "spark.sql.session.timeZone": "America/Los_Angeles",
    # Use an embedded, in-memory Hive metastore.
    "spark.hadoop.javax.jdo.option.ConnectionURL": "jdbc:derby:memory:metastore;create=true",
}


def pytest_collection_modifyitems(items: list[pytest.Item]) -> None:
    """Run Hive metastore tests last so that the session is restarted only once."""
    items.sort(
        key=lambda item: hasattr(item, "callspec")
        and "hive" in item.callspec.id.split("-")
    )


@pytest.fixture(scope="session")
def sessions(
    tmp_path_factory: pytest.TempPathFactory,
) -> Iterator[Callable[[str], SparkSession]]:
    """Yield a session factory keyed by catalog. Only one session can be active per process."""
    active_sessions: dict[str, SparkSession] = {}

    def get_session(catalog: str) -> SparkSession:
        if catalog not in active_sessions:
            while active_sessions:
                active_sessions.popitem()[1].stop()
            tmp_dir = tmp_path_factory.mktemp("spark")
            settings = {
                "spark.sql.catalogImplementation": catalog,
                "spark.checkpoint.dir": str(tmp_dir / "shared"),
                "spark.sql.warehouse.dir": str(tmp_dir / "warehouse"),
            }
            spark = active_sessions[catalog] = build_session(
                "tableferry tests", TEST_SETTINGS | settings
            )
            spark.sparkContext.setLogLevel("OFF")
            spark._jvm.System.setProperty(
                "derby.stream.error.file", str(tmp_dir / "derby.log")
            )
        return active_sessions[catalog]

    yield get_session
    for spark in active_sessions.values():
        spark.stop()


@pytest.fixture
def catalog() -> str:
    """Return the default catalog. Override it with `with_both_catalogs` or `with_hive_catalog`."""
    return "in-memory"


@pytest.fixture
def spark(sessions: Callable[[str], SparkSession], catalog: str) -> SparkSession:
    return sessions(catalog)


@pytest.fixture
def warehouse(spark: SparkSession) -> Warehouse:
    return Warehouse.sandbox(spark)


@pytest.fixture
def database(spark: SparkSession) -> str:
    """Create an empty in-memory Derby database and return its JDBC URL."""
    url = f"jdbc:derby:memory:source_{uuid4().hex}"
    spark._jvm.java.sql.DriverManager.getConnection(f"{url};create=true").close()
    return url


@pytest.fixture(scope="session")
def data_dir() -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
