from __future__ import annotations

import os
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import pytest

from pricedesk import build_session
from tests.builders import write_tables
from tests.odd_tables import generate_edge_case_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    settings = {
        "spark.sql.shuffle.partitions": "4",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        # Test tables are tiny, so startup overhead matters more than throughput.
        "spark.driver.memory": "3g",
        "spark.sql.sources.parallelPartitionDiscovery.threshold": "10000",
        "spark.sql.adaptive.coalescePartitions.minPartitionSize": "1m",
        # Use a time zone with daylight saving time to verify that results do not depend on it.
        "spark.sql.session.timeZone": "America/Chicago",
    }
    # Use four cores and allow one retry per task, since a cluster also retries failed tasks.
    session = build_session("local[4,2]", settings)
    session.sparkContext.setLogLevel("FATAL")
    return session


@pytest.fixture(scope="session")
def data_root() -> Path:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def sample_dir(data_root) -> str:
    """Return the directory containing the supplied sample tables."""
    return str(data_root / "sf0.01")


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory) -> str:
    """Return a directory of small edge-case tables with ties, duplicates, nulls and malformed content."""
    return write_tables(tmp_path_factory.mktemp("odd"), **generate_edge_case_tables())


@pytest.fixture(scope="session", params=["odd_dir", "sample_dir"])
def data_dir(request) -> str:
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="module")
def side_by_side(request):
    """Provide a runner that calls a function concurrently for each job ``name`` in the module's selected tests.

    The runner returns the completed futures by name. Small jobs mostly wait for Spark, so running several at once
    is much faster.
    """
    callspecs = (
        item.callspec
        for item in request.session.items
        if item.path == request.path and hasattr(item, "callspec")
    )
    job_names = dict.fromkeys(
        callspec.params["name"] for callspec in callspecs if "name" in callspec.params
    )

    def run_concurrently(job_fn):
        with ThreadPoolExecutor(4) as pool:
            return {name: pool.submit(job_fn, name) for name in job_names}

    return run_concurrently


@pytest.fixture
def tables(tmp_path_factory):
    """Provide a factory that writes the given rows as input tables and returns their directory.

    Omitted tables are empty, except ``feeds`` and ``markers``, which have default rows.
    """
    return lambda **rows_by_table: write_tables(
        tmp_path_factory.mktemp("tables"), **rows_by_table
    )


@pytest.fixture
def out_dir(tmp_path) -> str:
    return str(tmp_path / "out")


@pytest.fixture
def settings(spark):
    """Override Spark session settings for one test and restore them on teardown."""
    original_conf = {}

    def override_conf(overrides: dict[str, str]) -> None:
        for name, value in overrides.items():
            original_conf.setdefault(name, spark.conf.get(name))
            spark.conf.set(name, value)

    yield override_conf
    for name, value in original_conf.items():
        spark.conf.set(name, value)
