import os
from pathlib import Path

import pytest
from hypothesis import settings
from pyspark.sql import SparkSession

from stargauge.session import build_session
from stargauge.sources.dataset import Dataset
from tests import made_up

settings.register_profile(
    "spark", max_examples=4, deadline=None, database=None, derandomize=True
)
settings.load_profile("spark")


def get_data_dir(scale_factor: str) -> str:
    """Return the directory of the generated tables for a scale factor."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.001 and sf0.01.",
            pytrace=False,
        )
    return str(Path(os.environ["TEST_DATA_DIR"], scale_factor))


@pytest.fixture(scope="session")
def spark():
    session = build_session(
        "stargauge-tests",
        "local[*]",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.ui.showConsoleProgress": "false",
            "spark.log.level": "ERROR",
            "spark.driver.memory": "6g",
            "spark.driver.extraJavaOptions": "-XX:+UseParallelGC -XX:ReservedCodeCacheSize=512m",
            "spark.sql.codegen.cache.maxEntries": "2000",
        },
    )
    yield session
    session.stop()


@pytest.fixture(scope="session")
def shuffling(spark) -> SparkSession:
    """A non-UTC session with auto-broadcast disabled, so that joins shuffle as at full scale."""
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.session.timeZone", "Pacific/Auckland")
    return session


@pytest.fixture(scope="session")
def tiny(spark) -> Dataset:
    """A dataset of 6,000 ratings."""
    return Dataset(spark, get_data_dir("sf0.001"))


@pytest.fixture(scope="session")
def small(spark) -> Dataset:
    """A dataset of 60,000 ratings, enough for trained models to show a measurable improvement."""
    return Dataset(spark, get_data_dir("sf0.01"))


@pytest.fixture(scope="session")
def odd(shuffling, tmp_path_factory) -> Dataset:
    """A skewed, dirty dataset that uses ``shuffling`` to exercise the large-scale code paths."""
    return Dataset(
        shuffling, made_up.write_dataset(tmp_path_factory.mktemp("odd"), made_up.odd())
    )


@pytest.fixture(scope="session")
def empty(spark, tmp_path_factory) -> Dataset:
    """A dataset of empty tables."""
    return Dataset(spark, made_up.write_dataset(tmp_path_factory.mktemp("empty"), {}))
