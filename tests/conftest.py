"""Shared fixtures for the Spark session and input directories."""

import os

import pytest
from pyspark.sql import SparkSession

from gatelag.__main__ import SESSION_SETTINGS
from tests.building import write_tables
from tests.odd_rows import read_tables_with_edge_cases


@pytest.fixture(scope="session")
def spark(pytestconfig, tmp_path_factory):
    """A small local session that uses a time zone with daylight saving time to expose time zone dependencies."""
    session = (
        SparkSession.builder.master("local[*]")
        .config(map=SESSION_SETTINGS)
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.shuffle.partitions", "4")
        .config("spark.default.parallelism", "2")
        .config("spark.sql.session.timeZone", "America/New_York")
        .config("spark.checkpoint.dir", str(tmp_path_factory.mktemp("shared")))
        .config("spark.sql.warehouse.dir", str(tmp_path_factory.mktemp("warehouse")))
        .config("spark.executorEnv.PYTHONPATH", str(pytestconfig.rootpath))
        # Tiny inputs run fastest with a small heap and the optimizing JIT compiler disabled.
        .config("spark.driver.memory", "3g")
        .config("spark.buffer.pageSize", "1m")
        .config(
            "spark.driver.extraJavaOptions",
            "-XX:+UseParallelGC -Xmn384m -XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=400m",
        )
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture
def configure(spark):
    """A function that overrides Spark configs for one test. Teardown unsets them, so only override defaults."""
    overridden_keys = []

    def set_conf(settings: dict) -> None:
        for key, value in settings.items():
            spark.conf.set(key, value)
            overridden_keys.append(key)

    yield set_conf
    for key in overridden_keys:
        spark.conf.unset(key)


@pytest.fixture
def many_blocks(configure):
    """Disable AQE partition coalescing so that even small inputs are sorted into multiple partitions."""
    configure({"spark.sql.adaptive.coalescePartitions.enabled": False})


@pytest.fixture(scope="session")
def data_dir():
    if "TEST_DATA_DIR" not in os.environ:
        pytest.exit(
            "Set TEST_DATA_DIR to the folder that holds the sample tables in sf0.001 and sf0.01."
        )
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def small_dir(data_dir):
    return os.path.join(data_dir, "sf0.001")


@pytest.fixture(scope="session")
def medium_dir(data_dir):
    """An input directory with enough flights to evaluate model accuracy."""
    return os.path.join(data_dir, "sf0.01")


@pytest.fixture(scope="session")
def odd_dir(small_dir, tmp_path_factory):
    """An input directory with the small tables plus all edge-case rows."""
    return write_tables(
        tmp_path_factory.mktemp("odd"), **read_tables_with_edge_cases(small_dir)
    )
