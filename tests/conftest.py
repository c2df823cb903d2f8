"""Shared pytest fixtures for the Spark session and test data directories."""

from __future__ import annotations

import inspect
import os
from concurrent.futures import ThreadPoolExecutor

import pytest

from riskloom.session import ROWS_PER_TASK, build_session
from tests.awkward import generate_edge_case_tables
from tests.helpers import write_tables


def get_test_data_dir(name: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.exit(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytest.ExitCode.USAGE_ERROR,
        )
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    settings = {
        "spark.sql.shuffle.partitions": "3",
        "spark.driver.memory": "6g",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        # Use a time zone with DST and a half-hour offset to catch results that are not in UTC.
        "spark.sql.session.timeZone": "America/St_Johns",
    }
    session = build_session("local[*]", settings)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def sample_dir():
    return get_test_data_dir("sf0.01")


@pytest.fixture(scope="session")
def large_dir():
    return get_test_data_dir("sf0.1")


@pytest.fixture(scope="session")
def awkward_dir(spark, tmp_path_factory):
    return write_tables(
        tmp_path_factory.mktemp("awkward"), **generate_edge_case_tables(seed=1)
    )


@pytest.fixture(scope="session")
def empty_dir(spark, tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("empty"))


@pytest.fixture
def data_dir(sample_dir, awkward_dir, empty_dir):
    """Return the data directories. `pytest_pyfunc_call` runs each test that uses this fixture once per directory."""
    dirty_data_dirs = filter(os.path.isdir, [get_test_data_dir("odd")])
    return [
        sample_dir,
        get_test_data_dir("sf0.001"),
        *dirty_data_dirs,
        awkward_dir,
        empty_dir,
    ]


def pytest_pyfunc_call(pyfuncitem):
    """Run a `data_dir` test on all directories concurrently, since jobs on small tables mostly use one core."""
    if "data_dir" not in pyfuncitem.funcargs:
        return None
    kwargs = {
        name: pyfuncitem.funcargs[name]
        for name in inspect.signature(pyfuncitem.obj).parameters
    }
    with ThreadPoolExecutor() as pool:
        futures = [
            pool.submit(pyfuncitem.obj, **kwargs | {"data_dir": directory})
            for directory in kwargs["data_dir"]
        ]
    for directory, future in zip(kwargs["data_dir"], futures):
        if error := future.exception():
            error.add_note(f"on the tables in {directory}")
            raise error
    return True


@pytest.fixture
def with_settings(spark):
    """Yield a function that overrides Spark session settings, and restore them after the test."""
    original_settings = {}

    def override_settings(settings):
        for name, value in settings.items():
            original_settings.setdefault(name, spark.conf.get(name, None))
            spark.conf.set(name, value)

    yield override_settings
    for name, value in original_settings.items():
        if value is None:
            spark.conf.unset(name)
        else:
            spark.conf.set(name, value)


@pytest.fixture
def tiny_tasks(with_settings):
    """Lower the rows-per-task limit to force operators to split groups across tasks."""
    with_settings({ROWS_PER_TASK: "9"})
