"""Shared fixtures for Spark sessions and season datasets."""

from __future__ import annotations

import os
import threading
from concurrent.futures import Future, ThreadPoolExecutor
from pathlib import Path

import pyarrow as pa
import pytest
from pyspark.sql import SparkSession

from panelscore.plans.joins import BROADCAST_SETTING
from panelscore.plans.skew import MIN_HOT_ROWS_SETTING
from panelscore.queries import catalog
from panelscore.session import LOCAL_JVM_OPTIONS, local_session
from tests import compare, seasons, together

# On inputs this small, the optimising JIT compiler costs more time than it saves.
_JVM_OPTIONS = f"{LOCAL_JVM_OPTIONS} -XX:TieredStopAtLevel=1"


def pytest_configure(config):
    config.addinivalue_line(
        "markers", "together: may run at the same time as others so marked"
    )
    config.pluginmanager.register(together)


class SeasonQueryRunner:
    """Runs queries against one season's data in the background, each at most once."""

    def __init__(
        self,
        spark: SparkSession,
        data_dir: str,
        output_root: Path,
        pool: ThreadPoolExecutor,
    ):
        self.spark = spark
        self.folder = data_dir
        self._outputs = output_root
        self._pool = pool
        self._runs: dict[str, Future] = {}
        self._lock = threading.Lock()

    def start(self, name: str) -> Future:
        with self._lock:
            if name not in self._runs:
                self._runs[name] = self._pool.submit(self._run, name)
        return self._runs[name]

    def result(self, name: str) -> pa.Table:
        return self.start(name).result()

    def output(self, name: str) -> Path:
        """Wait for a query to finish and return its output directory."""
        self.result(name)
        return self._outputs / name

    def stated(self, name: str) -> pa.Table:
        return compare.stated(name, self.folder)

    def _run(self, name: str) -> pa.Table:
        options = (
            {"output_dir": str(self._outputs / name)}
            if catalog.writes_output(name)
            else {}
        )
        return catalog.QUERIES[name](self.spark, self.folder, **options).toArrow()


@pytest.fixture(scope="session")
def spark():
    settings = {
        "spark.sql.shuffle.partitions": "3",
        "spark.driver.extraJavaOptions": _JVM_OPTIONS,
    }
    session = local_session(8, settings | {"spark.default.parallelism": "2"})
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def cluster(spark):
    """Return a session that forces large-data code paths and uses a fractional-hour UTC offset."""
    session = spark.newSession()
    session.conf.set(BROADCAST_SETTING, "0")
    session.conf.set(MIN_HOT_ROWS_SETTING, "10")
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    session.conf.set("spark.sql.session.timeZone", "Asia/Kathmandu")
    return session


@pytest.fixture(scope="session")
def open_season(tmp_path_factory):
    pool = ThreadPoolExecutor(6)
    yield lambda spark, data_dir: SeasonQueryRunner(
        spark, data_dir, tmp_path_factory.mktemp("outputs"), pool
    )
    pool.shutdown(cancel_futures=True)


@pytest.fixture(scope="session")
def sample(spark, open_season):
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds the sample tables in sf0.01"
        )
    return open_season(spark, f"{os.environ['TEST_DATA_DIR']}/sf0.01")


@pytest.fixture(scope="session")
def odd(cluster, open_season, tmp_path_factory):
    data_dir = seasons.write_season(
        tmp_path_factory.mktemp("odd"), **seasons.make_edge_case_tables()
    )
    return open_season(cluster, data_dir)


@pytest.fixture(scope="session")
def empty(spark, open_season, tmp_path_factory):
    return open_season(spark, seasons.write_season(tmp_path_factory.mktemp("empty")))


@pytest.fixture(params=["sample", "odd"])
def season(request):
    return request.getfixturevalue(request.param)
