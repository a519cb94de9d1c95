import os

import pytest
from pyspark.sql import SparkSession

from farehouse.session import configure
from farehouse.sinks.warehouse import Warehouse
from tests import datasets

# The tests run thousands of tiny jobs, too short to benefit from the JVM's optimising JIT compiler or concurrent GC.
JVM_OPTIONS = (
    "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:MetaspaceSize=512m "
    "-XX:+UseParallelGC -XX:+UseTransparentHugePages -Xms2g -Xmn1g"
)

# Force the large-data code paths on small inputs: no broadcast joins, salted keys and multiple shuffle partitions.
LARGE_DATA_SETTINGS = {
    "spark.farehouse.lookup.maxBroadcastBytes": "0",
    "spark.farehouse.lookup.rowsPerTask": "50",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.shuffle.partitions": "3",
}


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = (
        SparkSession.builder.master("local[*]")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.driver.memory", "3g")
        .config("spark.driver.extraJavaOptions", JVM_OPTIONS)
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.ui.retainedExecutions", "10")
        .config("spark.sql.codegen.cache.maxEntries", "2000")
        .config("spark.python.sql.dataFrameDebugging.enabled", "false")
        .config("spark.sql.warehouse.dir", str(tmp_path_factory.mktemp("catalog")))
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("OFF")
    return configure(session)


@pytest.fixture(scope="session")
def spark_as_for_large_data(spark):
    session = configure(spark.newSession())
    for key, value in LARGE_DATA_SETTINGS.items():
        session.conf.set(key, value)
    return session


@pytest.fixture(params=["spark", "spark_as_for_large_data"])
def either_spark(request):
    return request.getfixturevalue(request.param)


@pytest.fixture
def warehouse(spark, tmp_path):
    return Warehouse(spark, tmp_path / "warehouse", prefix=f"{tmp_path.name.lower()}_")


def get_sample_data_dir(scale: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.skip("TEST_DATA_DIR does not name the folder of the sample tables")
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


@pytest.fixture(scope="session")
def small_data():
    return get_sample_data_dir("sf0.001")


@pytest.fixture(scope="session")
def medium_data():
    return get_sample_data_dir("sf0.01")


@pytest.fixture(scope="session")
def awkward_data(tmp_path_factory):
    return datasets.write_edge_case_tables(tmp_path_factory.mktemp("awkward"))


@pytest.fixture(scope="session")
def empty_data(tmp_path_factory):
    return datasets.write_tables(tmp_path_factory.mktemp("empty"))
