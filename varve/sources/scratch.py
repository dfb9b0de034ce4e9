"""Scratch storage that is shared by all executors and survives executor loss."""

import atexit
import shutil
import tempfile
from collections.abc import Iterator
from contextlib import contextmanager, suppress
from functools import cache

from py4j.protocol import Py4JError
from pyspark.sql import DataFrame, SparkSession

from varve.sources.storage import Location, OwnLocation

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"

BROADCAST_ROWS = 1_000_000
BROADCAST_BYTES = 16 << 20

_scratch_folders: list[OwnLocation] = []
_session_folders: list[OwnLocation] = []


@contextmanager
def workspace(spark: SparkSession, label: str) -> Iterator[Location]:
    """Yield a new directory under the session's scratch root and delete it when the block exits."""
    directory = _get_scratch_root(spark).fresh_child(f"varve-{label}")
    try:
        yield directory
    finally:
        directory.remove()


def scratch_folder(spark: SparkSession, label: str) -> Location:
    """Like :func:`workspace`, but retained for data that a returned DataFrame will read later."""
    directory = _get_scratch_root(spark).fresh_child(f"varve-{label}")
    _scratch_folders.append(directory)
    return directory


def session_folder(spark: SparkSession, label: str) -> Location:
    """Like :func:`workspace`, but retained until process exit for files executors may fetch."""
    directory = _get_scratch_root(spark).fresh_child(f"varve-{label}")
    _session_folders.append(directory)
    return directory


def release_scratch() -> None:
    """Delete the directories created by :func:`scratch_folder`. Call once no result needs them.

    They are also deleted at process exit.
    """
    while _scratch_folders:
        _scratch_folders.pop().remove()


@atexit.register
def _release_all() -> None:
    # The directories are unreachable if the JVM has already shut down.
    with suppress(Py4JError, OSError):
        for directory in (*_scratch_folders, *_session_folders):
            directory.remove()


def materialize(rows: DataFrame, scratch: Location | None = None) -> DataFrame:
    """Write rows to Parquet in the given workspace or a new scratch directory, and read them back.

    This truncates the lineage, isolates the result from later changes to the source, and gives
    the planner accurate size statistics.
    """
    return _write_and_read_back(rows, scratch)[0]


def pin_lookup(rows: DataFrame, scratch: Location | None = None) -> DataFrame:
    """:func:`materialize` the smaller side of a join, and broadcast it if its measured size allows.

    A larger one is shuffled. Because it is then a plain table scan, AQE can apply its skew join
    optimization, which it cannot do when a side comes directly from an aggregation.
    """
    lookup_df, directory = _write_and_read_back(rows, scratch)
    can_broadcast = (
        directory.size_bytes() <= BROADCAST_BYTES
        and lookup_df.count() <= BROADCAST_ROWS
    )
    return lookup_df.hint("broadcast") if can_broadcast else lookup_df


def _write_and_read_back(
    rows: DataFrame, scratch: Location | None
) -> tuple[DataFrame, Location]:
    directory = (scratch or scratch_folder(rows.sparkSession, "pinned")).fresh_child(
        "rows"
    )
    rows.write.parquet(directory.path)
    return (
        rows.sparkSession.read.schema(rows.schema).parquet(directory.escaped),
        directory,
    )


def _get_scratch_root(spark: SparkSession) -> Location:
    root = (
        spark.conf.get(SHARED_FOLDER_SETTING, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if not root:
        if spark.sparkContext.master.partition("[")[0] != "local":
            raise ValueError(
                f"set {SHARED_FOLDER_SETTING} to a folder that all executors share"
            )
        root = _get_local_scratch_root()
    return Location(spark, root)


@cache
def _get_local_scratch_root() -> str:
    temp_dir = tempfile.mkdtemp(prefix="varve-")
    atexit.register(shutil.rmtree, temp_dir, ignore_errors=True)
    return f"file://{temp_dir}"
