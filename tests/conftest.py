from __future__ import annotations

import os
from collections.abc import Callable
from concurrent.futures import Future, ThreadPoolExecutor
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from tests.shops import generate_edge_case_tables, write_shop
from tests.stops import FailureInjector
from tillhouse.session import build_session
from tillhouse.sources.folders import Folder

# Force salted joins, as if every table were too large to broadcast.
NO_BROADCAST = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.tillhouse.minSaltedBytes": "0",
}

# The suite runs thousands of tiny jobs, so compilation rather than row processing dominates the runtime.
FAST_STARTUP_CONF = {
    "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC",
    "spark.sql.codegen.cache.maxEntries": "10000",
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.sql.ui.retainedExecutions": "10",
}


@pytest.fixture(scope="session")
def spark(tmp_path_factory) -> SparkSession:
    conf = {
        "spark.sql.shuffle.partitions": "8",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("checkpoints")),
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        "spark.driver.memory": "6g",
        "spark.ui.showConsoleProgress": "false",
    }
    session = build_session("tests", "local[*]", conf | FAST_STARTUP_CONF)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def session_with(spark) -> Callable[[dict[str, str]], SparkSession]:
    """Return a factory that creates sessions from ``spark`` with config overrides."""

    def create_session(overrides: dict[str, str]) -> SparkSession:
        session = spark.newSession()
        for key, value in overrides.items():
            session.conf.set(key, value)
        return session

    return create_session


@pytest.fixture(scope="session")
def data_dir() -> Path:
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def awkward_shop(tmp_path_factory) -> str:
    return write_shop(tmp_path_factory.mktemp("awkward"), **generate_edge_case_tables())


@pytest.fixture(scope="session")
def empty_shop(tmp_path_factory) -> str:
    return write_shop(
        tmp_path_factory.mktemp("empty"),
        schema_versions=[],
        products=[],
        crypto_rates=[],
    )


@pytest.fixture(scope="session")
def _started_cases():
    with ThreadPoolExecutor(min(os.cpu_count() or 1, 6)) as pool:
        yield pool, {}
        pool.shutdown(cancel_futures=True)


@pytest.fixture
def side_by_side(request, _started_cases) -> Callable[[Callable], None]:
    """Run ``check(**params)`` concurrently for all selected cases of a test and wait for the current case.

    Small Spark jobs spend most of their time waiting, so running them concurrently makes the suite several times faster.
    """
    pool, futures = _started_cases

    def run(check: Callable) -> None:
        if request.node.nodeid not in futures:
            for item in request.session.items:
                if item.function is request.function:
                    futures[item.nodeid] = pool.submit(check, **item.callspec.params)
        future: Future = futures[request.node.nodeid]
        future.result()

    return run


@pytest.fixture(scope="session")
def stops():
    """Let a test inject a job failure immediately after a write."""
    injector = FailureInjector(Folder.write_rows)
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(Folder, "write_rows", lambda *args: injector.write_rows(*args))
        yield injector
