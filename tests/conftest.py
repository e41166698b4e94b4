"""Shared pytest fixtures for the Spark session and the sample data directory."""

import os
from collections.abc import Callable, Iterator

import pytest
from pyspark.sql import SparkSession

from hourloom.session import build_session

pytest.register_assert_rewrite("tests.support")

SETTINGS = {
    # A half-hour UTC offset and daylight saving expose any dependence on the session time zone.
    "spark.sql.session.timeZone": "America/St_Johns",
    # The remaining settings favor fast startup over peak throughput, as test inputs are small.
    "spark.sql.shuffle.partitions": "3",
    "spark.buffer.pageSize": "1m",
    "spark.driver.memory": "3g",
    "spark.driver.extraJavaOptions": (
        "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=256m -XX:+UseParallelGC -Xmn256m"
    ),
}


@pytest.fixture(scope="session")
def spark() -> SparkSession:
    session = build_session("local[8]", SETTINGS)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def sample_dir() -> str:
    if not (data_dir := os.environ.get("TEST_DATA_DIR")):
        pytest.fail("set TEST_DATA_DIR to the folder that holds sf0.01", pytrace=False)
    return f"{data_dir}/sf0.01"


@pytest.fixture
def configure(spark: SparkSession) -> Iterator[Callable[[str, str], None]]:
    """Override session settings for the duration of one test."""
    original_settings = {}

    def set_conf(key: str, value: str) -> None:
        original_settings.setdefault(key, spark.conf.get(key, None))
        spark.conf.set(key, value)

    yield set_conf
    for key, value in original_settings.items():
        if value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, value)
