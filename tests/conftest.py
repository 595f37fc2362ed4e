from __future__ import annotations

import os

import pytest
from pyspark.sql import SparkSession

from tests.awkward import generate_edge_case_tables
from tests.support import (
    LARGE_TABLE_CONF,
    run_jobs_concurrently,
    settings,
    write_tables,
)


@pytest.fixture(scope="session")
def spark():
    """Local SparkSession with a non-UTC time zone, since no result may depend on the session time zone."""
    session = (
        SparkSession.builder.master("local[*]")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.sql.session.timeZone", "America/St_Johns")
        .config("spark.driver.memory", "4g")
        .config("spark.python.sql.dataFrameDebugging.enabled", "false")
        .config("spark.sql.artifact.isolation.enabled", "false")
        .config("spark.sql.codegen.cache.maxEntries", "2000")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture
def many_partitions(spark):
    """Disable AQE partition coalescing so that small shuffles span all partitions, as large ones would."""
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        yield


@pytest.fixture(scope="session")
def sample_dir() -> str:
    """Directory of realistic sample tables with about a thousand users."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail("set TEST_DATA_DIR to the folder that holds sf0.01", pytrace=False)
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory) -> str:
    return write_tables(
        tmp_path_factory.mktemp("awkward"), **generate_edge_case_tables(seed=1)
    )


@pytest.fixture(scope="session")
def crowd_dir(tmp_path_factory) -> str:
    """Directory of edge-case tables with enough users to fit models on."""
    return write_tables(
        tmp_path_factory.mktemp("crowd"),
        **generate_edge_case_tables(seed=2, num_users=900),
    )


@pytest.fixture(scope="module", params=["sample_dir", "crowd_dir"])
def data_dir(request) -> str:
    """Input directory, parametrized over the sample tables and the edge-case tables."""
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="module")
def result_of(request, spark, data_dir, crowd_dir):
    """Run each job in the test module's ``JOB_NAMES`` on ``data_dir`` and return the results."""
    with settings(spark, LARGE_TABLE_CONF if data_dir == crowd_dir else {}):
        return run_jobs_concurrently(spark, request.module.JOB_NAMES, data_dir)


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory) -> str:
    return write_tables(tmp_path_factory.mktemp("empty"))
