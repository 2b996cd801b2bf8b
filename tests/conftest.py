import os

import pytest

from meterhouse import Landing, Warehouse
from meterhouse.session import build_session
from tests.awkward import generate_edge_case_tables
from tests.support import write_landing


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """Create a session in neither UTC nor the business time zone. Results must not depend on the session time zone."""
    spark_conf = {
        "spark.sql.session.timeZone": "America/Los_Angeles",
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "4g",
        "spark.driver.extraJavaOptions": "-XX:+UseParallelGC -XX:ReservedCodeCacheSize=512m",
        "spark.sql.sources.parallelPartitionDiscovery.threshold": "1000",
        "spark.ui.showConsoleProgress": "false",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("checkpoints")),
    }
    spark = build_session("local[*]", spark_conf)
    spark.sparkContext.setLogLevel("ERROR")
    return spark


@pytest.fixture(scope="session")
def data_dir():
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds the sample tables in sf0.01",
            pytrace=False,
        )
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory):
    return write_landing(
        tmp_path_factory.mktemp("awkward"), **generate_edge_case_tables(seed=1)
    )


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory):
    return write_landing(tmp_path_factory.mktemp("empty"))


@pytest.fixture
def warehouse(spark, tmp_path):
    return Warehouse(spark, tmp_path / "warehouse")


@pytest.fixture
def land(spark, tmp_path_factory):
    """Return a factory that builds a landing directory from lists of rows, one keyword argument per table."""
    return lambda **rows_by_table: Landing(
        spark, write_landing(tmp_path_factory.mktemp("landing"), **rows_by_table)
    )
