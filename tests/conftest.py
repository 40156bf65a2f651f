"""Fixtures shared by all tests."""

import inspect
import os
from collections.abc import Callable, Iterator
from concurrent.futures import Future, ThreadPoolExecutor
from operator import itemgetter

import pyarrow as pa
import pytest
from pyspark.sql import SparkSession

from barflow.operators import joins
from barflow.plans.catalog import named_queries
from barflow.session import build_session
from barflow.sources.keyed_table import KeyedTable
from tests.market import make_dirty_market, write_market


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> Iterator[SparkSession]:
    spark_conf = {
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        "spark.driver.memory": "4g",
        # Long sessions evict skipped stages first, and some tests aggregate over all stages.
        "spark.ui.retainedStages": "1000000",
        # On tiny tables the JVM's optimizing compiler costs more time than it saves.
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
        # A zone with daylight saving exposes any result that depends on the session time zone.
        "spark.sql.session.timeZone": "America/New_York",
    }
    session = build_session(4, spark_conf)
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_dir() -> str:
    """Directory of sample tables large enough to contain every kind of data quality issue."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail("set TEST_DATA_DIR to the folder that holds sf0.01", pytrace=False)
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def market() -> dict[str, list[dict]]:
    """Rows of a small market dataset with many edge cases, keyed by table name."""
    return make_dirty_market()


@pytest.fixture(scope="session")
def market_dir(market, tmp_path_factory: pytest.TempPathFactory) -> str:
    """Data directory containing the ``market`` dataset."""
    return write_market(market, tmp_path_factory.mktemp("market"))


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    """Data directory containing only empty tables."""
    return write_market({}, tmp_path_factory.mktemp("empty"))


@pytest.fixture(scope="module")
def results(spark, request) -> Iterator[dict[tuple[str, str], Future]]:
    """Query result futures for a module parametrized by query ``name`` and ``tables`` fixture.

    On tables this small, query time is mostly single-threaded planning, so queries run
    concurrently.
    """

    def run_query(name: str, input_dir: str) -> pa.Table:
        return named_queries()[name](spark, input_dir).toArrow()

    module_items = [
        item for item in request.session.items if item.module is request.module
    ]
    param_sets = [item.callspec.params for item in module_items]
    pool = ThreadPoolExecutor(5)
    yield {
        (name, tables): pool.submit(run_query, name, request.getfixturevalue(tables))
        for name, tables in map(itemgetter("name", "tables"), param_sets)
    }
    pool.shutdown(cancel_futures=True)


@pytest.fixture(scope="module")
def side_by_side(
    request, tmp_path_factory: pytest.TempPathFactory
) -> dict[pytest.Item, Future]:
    """Run a module's Spark tests concurrently, each with its own temporary directories.

    Tests that patch globals or capture logs are excluded and run serially afterwards.
    """
    futures = {}
    with ThreadPoolExecutor(5) as pool:
        for item in (
            item for item in request.session.items if item.module is request.module
        ):
            arg_names = inspect.signature(item.function).parameters.keys()
            if "spark" in item.fixturenames and arg_names.isdisjoint(
                {"caplog", "monkeypatch"}
            ):
                case_dir = tmp_path_factory.mktemp("case")
                overrides = {"tmp_path": case_dir, "out": str(case_dir / "out")}
                overrides |= item.callspec.params if hasattr(item, "callspec") else {}
                args = [
                    (
                        overrides[name]
                        if name in overrides
                        else request.getfixturevalue(name)
                    )
                    for name in arg_names
                ]
                futures[item] = pool.submit(item.function, *args)
    return futures


def pytest_pyfunc_call(pyfuncitem: pytest.Function) -> bool | None:
    """Report the outcome of a test that the ``side_by_side`` fixture has already run."""
    if future := pyfuncitem.funcargs.get("side_by_side", {}).get(pyfuncitem):
        future.result()
        return True
    return None


@pytest.fixture(scope="module")
def crashes() -> Iterator[set[str]]:
    """Set of directories for fault injection: the next upsert under each fails after writing."""
    crash_dirs: set[str] = set()

    def upsert_and_crash(table, *args, original_upsert=KeyedTable.upsert, **kwargs):
        version = original_upsert(table, *args, **kwargs)
        for crash_dir in filter(table.path.startswith, crash_dirs.copy()):
            crash_dirs.remove(crash_dir)
            raise OSError("lost the cluster")
        return version

    with pytest.MonkeyPatch.context() as monkeypatch:
        monkeypatch.setattr(KeyedTable, "upsert", upsert_and_crash)
        yield crash_dirs


@pytest.fixture(scope="session")
def salt_every_join() -> Callable[[pytest.MonkeyPatch], None]:
    """Function that forces later lookups to use salted joins, as for large, skewed tables."""

    def lower_thresholds(monkeypatch: pytest.MonkeyPatch) -> None:
        monkeypatch.setattr(joins, "BROADCAST_ROWS", 0)
        monkeypatch.setattr(joins, "ROWS_PER_SALT", 1)

    return lower_thresholds


@pytest.fixture
def out(tmp_path) -> str:
    """Path of an output directory that does not exist yet."""
    return str(tmp_path / "out")
