from __future__ import annotations

import os
import threading
from collections.abc import Iterator
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from tests import odd_rows
from tests.builders import TOWNS, make_dataframe
from tripkit import schemas
from tripkit.operators.joins import BROADCAST_SETTING
from tripkit.plans.enrichment import Geocoder
from tripkit.session import build_session, session_settings

NO_BROADCAST = {BROADCAST_SETTING: "-1", "spark.sql.autoBroadcastJoinThreshold": "-1"}


@pytest.fixture(scope="session")
def spark() -> SparkSession:
    settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "4g",
        "spark.ui.showConsoleProgress": "false",
        "spark.stage.maxConsecutiveAttempts": "50",
        # The tests run thousands of tiny jobs, so query planning and code generation dominate the runtime.
        "spark.sql.codegen.cache.maxEntries": "2000",
        "spark.sql.artifact.isolation.enabled": "false",
        "spark.sql.ui.explainMode": "simple",
        # Use a time zone with daylight saving time to expose results that depend on the session time zone.
        "spark.sql.session.timeZone": "America/New_York",
    }
    session = build_session("local[*]", settings)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def data_root() -> Path:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def sample_dir(data_root: Path) -> str:
    return str(data_root / "sf0.01")


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    return odd_rows.write(tmp_path_factory.mktemp("odd"))


@pytest.fixture(scope="session", params=["sample_dir", "odd_dir"])
def data_dir(request: pytest.FixtureRequest) -> str:
    """Parametrize a test over the sample and edge-case data directories."""
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="session")
def geocoder(spark: SparkSession) -> Geocoder:
    return Geocoder(make_dataframe(spark, schemas.PLACE, TOWNS))


@pytest.fixture
def without_broadcast(spark: SparkSession) -> Iterator[None]:
    """Disable broadcast joins for the duration of a test."""
    with session_settings(spark, NO_BROADCAST):
        yield


@pytest.fixture(params=["broadcast", "partitioned"])
def either_join(request: pytest.FixtureRequest) -> None:
    """Run a test once with broadcast joins and once without."""
    if request.param == "partitioned":
        request.getfixturevalue("without_broadcast")


@pytest.fixture
def losing_shuffle_files(spark):
    """Simulate executor loss by repeatedly unregistering all shuffle output."""
    spark_env = spark._jvm.org.apache.spark.SparkEnv.get()
    stop_event = threading.Event()

    def remove_shuffle_outputs() -> None:
        delay = 0.2
        # Back off exponentially so that stages eventually complete, even on a slow machine.
        while not stop_event.wait(delay := delay * 1.1):
            spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())

    thread = threading.Thread(target=remove_shuffle_outputs)
    thread.start()
    yield
    stop_event.set()
    thread.join()
