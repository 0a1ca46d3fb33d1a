import inspect
import os
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path
from unittest.mock import patch

import duckdb
import pytest

from quotesieve.session import ROWS_PER_TASK, session_builder
from tests.support import awkward
from tests.support.crashes import create_text_or_crash
from tests.support.sessions import settings
from tests.support.tables import load_tables, collect_rows, save_tables

# Tests run many tiny jobs, for which the optimising JIT compiler costs more than it saves.
FAST_STARTUP_JVM_OPTIONS = (
    "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=256m -XX:+UseParallelGC"
)

# Lower the per-task row limit so that groups of a few dozen rows exceed it.
SMALL_TASK_CONF = {ROWS_PER_TASK: "12"}


def pytest_addoption(parser):
    parser.addoption(
        "--tables",
        help="compare the jobs on this folder of input tables instead of the usual one",
    )


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    # A time zone with DST exposes results that depend on the session time zone. Failed tasks are retried once.
    session = (
        session_builder("quotesieve-tests")
        .master("local[*,2]")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.sql.session.timeZone", "America/New_York")
        .config("spark.sql.warehouse.dir", str(tmp_path_factory.mktemp("warehouse")))
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.driver.memory", "4g")
        .config("spark.driver.extraJavaOptions", FAST_STARTUP_JVM_OPTIONS)
        .config("spark.sql.codegen.cache.maxEntries", "2000")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def sample_dir():
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def data_dir(request, spark, sample_dir, tmp_path_factory):
    """Return a directory containing the sample tables plus edge-case rows."""
    if request.config.getoption("--tables"):
        return request.config.getoption("--tables")
    sample = load_tables(sample_dir)
    combined = {
        name: sample[name].to_pylist() + rows for name, rows in awkward.tables().items()
    }
    return save_tables(tmp_path_factory.mktemp("tables"), **combined)


@pytest.fixture(scope="session")
def tables(data_dir):
    """Return the rows of each table in ``data_dir`` as dictionaries."""
    return {name: table.to_pylist() for name, table in load_tables(data_dir).items()}


@pytest.fixture(scope="session")
def run_sql(data_dir):
    """Run DuckDB SQL over the tables in ``data_dir``."""
    connection = duckdb.connect()
    for name, table in load_tables(data_dir).items():
        connection.from_arrow(table).create(name)
    return lambda sql: connection.sql(sql).to_arrow_table().to_pylist()


@pytest.fixture(scope="session", autouse=True)
def crashable_commits():
    with patch("quotesieve.sources.filesystem.create_text", create_text_or_crash):
        yield


@pytest.fixture(scope="session")
def side_by_side(request, spark, data_dir, tmp_path_factory):
    """Run all selected tests that use this fixture concurrently, each in its own Spark session.

    On small tables, planning and scheduling dominate the runtime, so a single job leaves the cores idle.
    If a test requests ``result``, only its ``job`` runs here. Otherwise the whole test runs here, and it
    may accept ``spark``, ``tmp_path``, ``small_tasks`` and its parametrized arguments.
    """

    def run_test(test, tmp_dir):
        session = spark.newSession()
        params = test.callspec.params if hasattr(test, "callspec") else {}
        with settings(
            session, SMALL_TASK_CONF if "small_tasks" in test.fixturenames else {}
        ):
            if "result" in test.fixturenames:
                return collect_rows(params["job"](session, data_dir))
            params = params | {
                "spark": session,
                "tmp_path": tmp_dir,
                "small_tasks": None,
            }
            return test.function(
                **{
                    name: params[name]
                    for name in inspect.signature(test.function).parameters
                }
            )

    tests = [
        test
        for test in reversed(request.session.items)
        if "side_by_side" in test.fixturenames
    ]
    with ThreadPoolExecutor(max_workers=6) as pool:
        return {
            test: pool.submit(run_test, test, tmp_path_factory.mktemp("work"))
            for test in tests
        }


@pytest.fixture
def result(request, side_by_side, job):
    """Return the rows produced by running the test's ``job`` parameter on ``data_dir``."""
    return side_by_side[request.node].result()


@pytest.hookimpl(tryfirst=True)
def pytest_pyfunc_call(pyfuncitem):
    """Report the outcome of a test already run by ``side_by_side`` instead of running it again."""
    if (
        "side_by_side" in pyfuncitem.fixturenames
        and "result" not in pyfuncitem.fixturenames
    ):
        pyfuncitem.funcargs["side_by_side"][pyfuncitem].result()
        return True
    return None


@pytest.fixture
def small_tasks(spark):
    with settings(spark, SMALL_TASK_CONF):
        yield
