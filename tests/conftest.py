import os

import pytest
from pyspark.sql import SparkSession

from swipelake.lake import Lake
from swipelake.session import STARTUP_CONF, BROADCAST_BYTES, HOT_KEY_ROWS, overriding
from swipelake.sources.datasets import load
from tests import awkward


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """Create a Spark session in a non-UTC time zone with a DST transition on 4 October 2026.

    Results must not depend on the time zone or on DST. As on a cluster, failed tasks are retried.
    """
    session = (
        SparkSession.builder.master("local[4,2]")
        .config(map=STARTUP_CONF)
        .config("spark.ui.showConsoleProgress", False)
        .config("spark.driver.memory", "4g")
        .config(
            "spark.driver.extraJavaOptions",
            "-XX:+UseParallelGC -XX:ReservedCodeCacheSize=1g",
        )
        .config("spark.sql.shuffle.partitions", 4)
        .config("spark.sql.session.timeZone", "Australia/Adelaide")
        .config("spark.sql.warehouse.dir", str(tmp_path_factory.mktemp("warehouse")))
        .config("spark.checkpoint.dir", str(tmp_path_factory.mktemp("scratch")))
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sample_dir():
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail("set TEST_DATA_DIR to the folder that holds sf0.01", pytrace=False)
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def sample_payments(spark, sample_dir):
    return load(spark, sample_dir, "silver_payments")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory):
    return awkward.write_folder(tmp_path_factory.mktemp("awkward"), awkward.tables())


@pytest.fixture(scope="session")
def flooded_dir(tmp_path_factory):
    return awkward.write_folder(
        tmp_path_factory.mktemp("flooded"), awkward.skewed_tables()
    )


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory):
    return awkward.write_folder(tmp_path_factory.mktemp("empty"), {})


@pytest.fixture
def cluster_plans(spark):
    """Force large-data query plans on small inputs: disable broadcast joins and split hot keys."""
    settings = {
        BROADCAST_BYTES.key: "0",
        HOT_KEY_ROWS.key: "8",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
    }
    with overriding(spark, settings):
        yield


@pytest.fixture(params=["small", "large"])
def either_plan(request):
    if request.param == "large":
        request.getfixturevalue("cluster_plans")


@pytest.fixture(params=["sample", "awkward"])
def data_dir(request):
    """Parametrize over sample data with default plans and edge-case data with large-data plans."""
    if request.param == "awkward":
        request.getfixturevalue("cluster_plans")
    return request.getfixturevalue(f"{request.param}_dir")


@pytest.fixture
def lake(spark, tmp_path):
    return Lake(spark, str(tmp_path / "lake"))
