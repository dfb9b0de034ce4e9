"""Shared fixtures for the Spark session and test data exports."""

import os
from collections.abc import Callable, Iterator
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from tests.awkward_export import write_edge_case_export, write_export
from varve import LogZone, SnapshotZone, StagingZone
from varve.session import build_session
from varve.sources.event_log import EventLog
from varve.sources.scratch import SHARED_FOLDER_SETTING, release_scratch
from varve.sources.snapshot_store import SnapshotStore
from varve.sources.storage import Location

pytest.register_assert_rewrite("tests.sql_check")


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> Iterator[SparkSession]:
    """Provide a local session in a DST time zone. Results must not depend on the time zone."""
    settings = {
        "spark.master": "local[*]",
        "spark.driver.memory": "6g",
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.sources.parallelPartitionDiscovery.parallelism": "8",
        "spark.sql.session.timeZone": "America/Los_Angeles",
    }
    session = build_session("varve-tests", settings)
    session.sparkContext.setLogLevel("ERROR")
    if not session.conf.get(SHARED_FOLDER_SETTING, None):
        session.sparkContext.setCheckpointDir(str(tmp_path_factory.mktemp("shared")))
    yield session
    release_scratch()
    session.stop()


@pytest.fixture(scope="session")
def exports(tmp_path_factory: pytest.TempPathFactory) -> dict[str, str]:
    """Return the directories of the small, medium, edge-case and empty mill exports."""
    data_dir = Path(os.environ["TEST_DATA_DIR"])
    generated_dir = tmp_path_factory.mktemp("exports")
    write_edge_case_export(generated_dir / "awkward")
    write_export(generated_dir / "empty")
    return {
        "small": str(data_dir / "sf0.001"),
        "medium": str(data_dir / "sf0.01"),
        "awkward": str(generated_dir / "awkward"),
        "empty": str(generated_dir / "empty"),
    }


@pytest.fixture
def folder(spark: SparkSession, tmp_path: Path) -> Location:
    """Return an empty temporary directory for the test."""
    return Location(spark, tmp_path)


@pytest.fixture
def staging(spark: SparkSession, tmp_path: Path) -> StagingZone:
    """Return an empty staging zone."""
    (tmp_path / "staging").mkdir()
    return StagingZone(spark, tmp_path / "staging", recorded_as="store://staging")


@pytest.fixture
def logs(spark: SparkSession, tmp_path: Path) -> LogZone:
    """Return an empty event-log zone."""
    return LogZone(spark, tmp_path / "event-log")


@pytest.fixture
def snapshots(spark: SparkSession, tmp_path: Path) -> SnapshotZone:
    """Return an empty snapshot zone."""
    return SnapshotZone(spark, tmp_path / "snapshot")


@pytest.fixture
def log(logs: LogZone) -> EventLog:
    """Return an empty event log for the table ``db/s/t``."""
    return logs.table("db/s/t")


@pytest.fixture
def store(snapshots: SnapshotZone) -> SnapshotStore:
    """Return an empty snapshot store for the table ``db/s/t``."""
    return snapshots.table("db/s/t")


@pytest.fixture
def configure(spark: SparkSession) -> Iterator[Callable[[str, object], None]]:
    """Provide a function that overrides a Spark config value for the duration of one test."""
    original_conf = {}

    def set_conf(key: str, value: object) -> None:
        original_conf.setdefault(key, spark.conf.get(key))
        spark.conf.set(key, str(value))

    yield set_conf
    for key, value in original_conf.items():
        spark.conf.set(key, value)
