"""Shared fixtures: the Spark session and the datasets for end-to-end query tests."""

from __future__ import annotations

import os
from concurrent.futures import ThreadPoolExecutor

import pytest

from cellwake.operators import timeline
from cellwake.session import build_session
from tests import awkward_city, build
from tests.city import CityDataset


def pytest_addoption(parser):
    parser.addoption(
        "--city",
        action="append",
        help="check whole queries on awkward[-SEED], empty or a folder under TEST_DATA_DIR",
    )


def pytest_generate_tests(metafunc):
    if "city" in metafunc.fixturenames:
        dataset_names = metafunc.config.getoption("city", None) or [
            "awkward",
            "sf0.01",
            "empty",
        ]
        metafunc.parametrize("city", dataset_names, indirect=True, scope="session")


@pytest.fixture(scope="session")
def spark():
    """Create a session with a non-UTC time zone, small Arrow batches and small timeline slices."""
    session = build_session(
        "tests",
        "local[*]",
        {
            "spark.driver.memory": "8g",
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.session.timeZone": "Asia/Kathmandu",
            "spark.sql.execution.arrow.maxRecordsPerBatch": "500",
            "spark.ui.showConsoleProgress": "false",
            timeline.SLICE_ROWS_SETTING: "4",
        },
    )
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def data_dir():
    """Return the root directory of the sample datasets."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.01 and sf0.1", pytrace=False
        )
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def city(request, spark, tmp_path_factory):
    """Yield a dataset on which the queries of all selected tests run concurrently."""
    scratch_dir = tmp_path_factory.mktemp("city")
    if request.param.startswith("awkward"):
        seed_args = map(int, request.param.split("-")[1:])
        tables_dir = build.write_tables(
            scratch_dir / "tables", **awkward_city.tables(*seed_args)
        )
    elif request.param == "empty":
        tables_dir = build.write_tables(scratch_dir / "tables")
    else:
        tables_dir = os.path.join(request.getfixturevalue("data_dir"), request.param)
    pool = ThreadPoolExecutor(max_workers=6)
    dataset = CityDataset(spark, tables_dir, scratch_dir, pool)
    for item in request.session.items:
        parameters = getattr(getattr(item, "callspec", None), "params", {})
        if parameters.get("city") == request.param and "query" in parameters:
            dataset.start(parameters["query"])
    yield dataset
    pool.shutdown(cancel_futures=True)


@pytest.fixture
def result(city, query):
    """Return the result of the query under test as a pandas DataFrame."""
    return city.table(query).to_pandas(date_as_object=False)


@pytest.fixture(scope="session")
def cells(spark):
    """Return the lookup table of the cells referenced by :func:`tests.build.parse_track`."""
    return build.table(spark, "cells", build.CELLS)


@pytest.fixture
def stop_at(monkeypatch):
    """Inject a one-time failure at the first call of ``owner.name`` that satisfies ``when``."""

    def inject_failure(owner, name, when=lambda *args, **kwargs: True):
        original = getattr(owner, name)

        def fail_once(*args, **kwargs):
            if not when(*args, **kwargs):
                return original(*args, **kwargs)
            monkeypatch.setattr(owner, name, original)
            raise InterruptedError("stopped by the test")

        monkeypatch.setattr(owner, name, fail_once)

    return inject_failure
