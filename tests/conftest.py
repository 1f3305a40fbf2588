from __future__ import annotations

import os
import sys
import uuid
from collections.abc import Iterator
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from crewlens.session import start_session
from crewlens.sources.store import Store
from tests.odd_tables import make_edge_case_tables
from tests.support import (
    NO_BROADCAST_SETTINGS,
    DATASET_SETTINGS,
    Dataset,
    settings,
    write_dataset,
)


class Stopped(Exception):
    """Raised to simulate an application crash."""


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> SparkSession:
    os.environ.setdefault("PYSPARK_PYTHON", sys.executable)
    session = start_session(
        {
            "spark.master": "local[4]",
            "spark.driver.memory": "4g",
            "spark.sql.shuffle.partitions": "4",
            "spark.sql.artifact.isolation.enabled": "false",  # Avoid compiling every plan twice in local mode
            "spark.ui.showConsoleProgress": "false",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
        }
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def sample() -> Dataset:
    """Return a realistic dataset large enough to test random sampling and models."""
    return Dataset(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def odd(tmp_path_factory: pytest.TempPathFactory) -> Dataset:
    return write_dataset(tmp_path_factory.mktemp("odd"), make_edge_case_tables())


@pytest.fixture(scope="session")
def empty(tmp_path_factory: pytest.TempPathFactory) -> Dataset:
    return write_dataset(tmp_path_factory.mktemp("empty"), {})


@pytest.fixture
def as_if_large(spark: SparkSession) -> Iterator[None]:
    with settings(spark, NO_BROADCAST_SETTINGS):
        yield


@pytest.fixture(params=DATASET_SETTINGS)
def dataset(request: pytest.FixtureRequest, spark: SparkSession) -> Iterator[Dataset]:
    """Parametrize a test over all datasets, applying each one's Spark settings."""
    with settings(spark, DATASET_SETTINGS[request.param]):
        yield request.getfixturevalue(request.param)


@pytest.fixture
def output(tmp_path: Path) -> str:
    return str(tmp_path / "output")


@pytest.fixture
def database(spark: SparkSession) -> str:
    """Return the JDBC URL of a new in-memory Derby database embedded in Spark's JVM."""
    spark._jvm.System.setProperty(
        "derby.stream.error.method", "java.io.OutputStream.nullOutputStream"
    )
    return f"jdbc:derby:memory:{uuid.uuid4().hex};create=true"


@pytest.fixture
def stop_at_commit(monkeypatch: pytest.MonkeyPatch):
    """Return a function that makes the nth subsequent commit raise ``Stopped``, before or after it takes effect."""
    original_commit = Store.commit

    def inject_failure(commit_number: int, after_effect: bool = False) -> type[Stopped]:
        call_counter = iter(range(1, 10_000))

        def patched_commit(store: Store) -> None:
            should_fail = next(call_counter) == commit_number
            if after_effect or not should_fail:
                original_commit(store)
            if should_fail:
                raise Stopped

        monkeypatch.setattr(Store, "commit", patched_commit)
        return Stopped

    return inject_failure
