from __future__ import annotations

import os
from contextlib import ExitStack, contextmanager

import pytest
from pyspark.sql import SparkSession
from tuneframe.operators import distribution, running
from tuneframe.plans.catalog import all_queries
from tuneframe.sources import json_arrays

EDGE_CASE_DATASET = "awkward"
MAX_CONCURRENT_QUERIES = 6


def pytest_addoption(parser):
    parser.addoption(
        "--tables",
        default=f"{EDGE_CASE_DATASET},sf0.01",
        help=f"comma-separated folders of TEST_DATA_DIR to check the queries on; '{EDGE_CASE_DATASET}' is built by the tests",
    )
    parser.addoption(
        "--awkward-seed",
        type=int,
        default=1,
        help="draws another set of awkward tables",
    )


def pytest_generate_tests(metafunc):
    if "tables" in metafunc.fixturenames:
        datasets = metafunc.config.getoption("--tables", default=EDGE_CASE_DATASET)
        metafunc.parametrize(
            "tables", datasets.split(","), indirect=True, scope="session"
        )


@pytest.fixture(scope="session")
def spark():
    session = (
        SparkSession.builder.master("local[*,2]")
        .config("spark.sql.shuffle.partitions", 3)
        .config("spark.default.parallelism", 3)
        .config("spark.driver.memory", "6g")
        .config(
            "spark.driver.extraJavaOptions",
            "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
        )
        .config("spark.python.sql.dataFrameDebugging.enabled", False)
        .config("spark.sql.codegen.cache.maxEntries", 2000)
        .config("spark.sql.session.timeZone", "Asia/Kolkata")
        .config("spark.ui.enabled", False)
        .config("spark.ui.showConsoleProgress", False)
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def data_folder():
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return os.environ["TEST_DATA_DIR"]


@contextmanager
def session_options(spark, options):
    original_options = {key: spark.conf.get(key) for key in options}
    try:
        for key, value in options.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in original_options.items():
            spark.conf.set(key, value)


@contextmanager
def large_input_paths(spark):
    """Force the large-input code paths on small inputs: staging, salting, splitting and no broadcast joins."""
    options = {
        "spark.sql.autoBroadcastJoinThreshold": -1,
        "spark.sql.adaptive.coalescePartitions.enabled": False,
    }
    with pytest.MonkeyPatch.context() as patch, session_options(spark, options):
        patch.setattr(distribution, "RECOMPUTE_BYTES", -1)
        patch.setattr(distribution, "ROWS_PER_SALT", 5)
        patch.setattr(running, "SCAN_TASK_BYTES", -1)
        patch.setattr(json_arrays, "PART_BYTES", 400)
        yield


@pytest.fixture
def as_if_large(spark):
    with large_input_paths(spark):
        yield


@pytest.fixture
def spark_settings(spark):
    """Yield a function that overrides Spark session options for the duration of one test."""
    with ExitStack() as stack:
        yield lambda options: stack.enter_context(session_options(spark, options))
