from __future__ import annotations

import os
from collections.abc import Callable, Iterator
from concurrent.futures import Future, ThreadPoolExecutor
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from airloom.session import get_session
from airloom.sources.folders import SHARED_FOLDER_SETTING
from tests.odd_fleet import odd_tables
from tests.support import SMALL_GROUPS_CONF, DataFolder, settings

CORES = min(os.cpu_count(), 8)
# The optimising JIT compiler costs more than it saves on tiny tables.
FAST_STARTUP_JVM_OPTIONS = "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m"


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> Iterator[SparkSession]:
    """Provide a session set to UTC+05:45 to expose results that depend on the time zone."""
    session = get_session(
        "airloom tests",
        cores=CORES,
        settings={
            "spark.driver.memory": "6g",
            "spark.driver.extraJavaOptions": FAST_STARTUP_JVM_OPTIONS,
            "spark.sql.shuffle.partitions": "3",
            "spark.sql.session.timeZone": "Asia/Kathmandu",
            SHARED_FOLDER_SETTING: str(tmp_path_factory.mktemp("shared")),
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="module")
def outcomes() -> dict[tuple[str, str], Future]:
    return {}


@pytest.fixture
def side_by_side(
    request: pytest.FixtureRequest, spark: SparkSession, outcomes, name: str
):
    """Run ``check(session, name)`` for a test that is parametrised by job ``name``.

    A job on tiny tables uses about one core, so the test's first case runs all selected cases
    concurrently, each in its own session. Each case then reports its own outcome.
    """
    test_name = request.node.originalname

    def run_check(check: Callable[[SparkSession, str], None]) -> None:
        if (test_name, name) not in outcomes:
            cases = [
                item for item in request.session.items if item.originalname == test_name
            ]
            with ThreadPoolExecutor(CORES) as pool:
                for job_name in (case.callspec.params["name"] for case in cases):
                    outcomes[test_name, job_name] = pool.submit(
                        check, spark.newSession(), job_name
                    )
        outcomes[test_name, name].result()

    return run_check


@pytest.fixture(scope="session")
def sample_data() -> Path:
    """Return the directory containing the sample tables in three sizes."""
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def odd_fleet(tmp_path_factory: pytest.TempPathFactory, spark: SparkSession) -> str:
    folder = DataFolder(tmp_path_factory.mktemp("odd_fleet"))
    for table, rows in odd_tables().items():
        folder.add(table, rows)
    return folder.path


@pytest.fixture
def data(tmp_path: Path, spark: SparkSession) -> DataFolder:
    """Provide empty input tables for the test to populate."""
    return DataFolder(tmp_path / "data")


@pytest.fixture
def out(tmp_path: Path) -> str:
    return str(tmp_path / "out")


@pytest.fixture
def small_pieces(spark: SparkSession) -> Iterator[None]:
    with settings(spark, SMALL_GROUPS_CONF):
        yield


@pytest.fixture(params=["whole", "cut"])
def any_pieces(request: pytest.FixtureRequest) -> None:
    """Run a test both without and with key splitting."""
    if request.param == "cut":
        request.getfixturevalue("small_pieces")
