import os
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from tests import made_up


def get_test_data_dir(scale_factor):
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.001 and sf0.01.",
            pytrace=False,
        )
    return str(Path(os.environ["TEST_DATA_DIR"], scale_factor))


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = (
        # Retry failed tasks, as a cluster would.
        SparkSession.builder.master("local[*, 2]")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.driver.memory", "3g")
        # Hundreds of tiny queries gain nothing from the JVM's optimising compiler.
        .config(
            "spark.driver.extraJavaOptions",
            "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=400m",
        )
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.checkpoint.dir", str(tmp_path_factory.mktemp("shared")))
        # Use a large UTC offset to catch results that depend on the session time zone.
        .config("spark.sql.session.timeZone", "Pacific/Auckland")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def sample_dir():
    """Dataset with 120 failed engines and 60 in service."""
    return get_test_data_dir("sf0.01")


@pytest.fixture(scope="session")
def tiny_dir():
    """Dataset with 12 failed engines and 6 in service."""
    return get_test_data_dir("sf0.001")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory):
    """Small edge-case dataset with duplicates, gaps, missing values and skewed keys."""
    return made_up.write_tables(
        tmp_path_factory.mktemp("awkward"), made_up.awkward_tables(), parts=3
    )


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory):
    return made_up.write_tables(
        tmp_path_factory.mktemp("empty"),
        {name: [] for name in made_up.awkward_tables()},
    )
