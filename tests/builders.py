"""Test helpers for building small event logs and staged files and for inspecting job output."""

import itertools
import random
from collections import Counter
from collections.abc import Iterable, Iterator
from contextlib import contextmanager, redirect_stdout
from datetime import date, datetime
from io import StringIO
from pathlib import Path
from unittest import mock

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import spark_partition_id

from varve import StagingZone
from varve.functions.events import LOG_COLUMNS, LOG_SCHEMA

KEYS = ["k"]
EVENT_SCHEMA = f"k string, v string, {LOG_SCHEMA}"


def stamp(time: datetime) -> str:
    """Format a timestamp for use in a file name."""
    return f"{time:%Y%m%d-%H%M%S}{time.microsecond // 1000:03d}"


def make_lineage(time: datetime, position: int | None, path: str) -> tuple:
    """Build a record's six lineage values. The sequence number is null if ``position`` is None."""
    sequence = None if position is None else f"{stamp(time)}{position:064d}"
    return (
        path,
        sequence,
        time.isoformat(" ", "milliseconds"),
        time.year,
        time.month,
        time.day,
    )


def make_event(
    key: str | None,
    op: str | None,
    time: str | datetime,
    value: str | None = None,
    position: int | None = 0,
    file: str | None = None,
) -> tuple:
    """Build a log row with key ``k`` and value ``v``. By default, each key gets its own files."""
    time = datetime.fromisoformat(time) if isinstance(time, str) else time
    return (
        key,
        value,
        op,
        *make_lineage(time, position, file or f"{key}/{stamp(time)}.csv"),
    )


def make_log_df(spark: SparkSession, events: Iterable[tuple]) -> DataFrame:
    """Create an event log DataFrame from :func:`make_event` rows."""
    column_names = ["k", "v", *LOG_COLUMNS]
    columns = list(zip(*events)) or [[]] * len(column_names)
    return spark.createDataFrame(
        pa.table(dict(zip(column_names, columns))), EVENT_SCHEMA
    )


def collect_row_counts(df: DataFrame, *columns: str) -> Counter:
    """Collect the given columns (all by default) and count the occurrences of each row tuple."""
    return Counter(map(tuple, df.select(*columns or df.columns).collect()))


def collect_values_by_key(df: DataFrame) -> dict:
    """Collect a mapping from ``k`` to ``v``, asserting that keys are unique."""
    pairs = list(collect_row_counts(df, "k", "v").elements())
    assert len(dict(pairs)) == len(pairs)
    return dict(pairs)


def stage(staging: StagingZone, path: str, text: str) -> Path:
    """Write a file to the staging zone and return its path."""
    file = Path(staging.root.path) / path
    file.parent.mkdir(parents=True, exist_ok=True)
    file.write_bytes(text.encode())
    return file


def data_files(folder: object) -> dict[str, bytes]:
    """Return the contents of all non-hidden Parquet files under a folder, by relative path."""
    root = Path(str(folder))
    paths = (path.relative_to(root) for path in root.rglob("*.parquet"))
    visible_paths = (
        path for path in paths if not any(part[0] in "_." for part in path.parts)
    )
    return {str(path): (root / path).read_bytes() for path in visible_paths}


def read_column_by_file(folder: object, column: str) -> list[list]:
    """Read a column's values from each data file, preserving row order within the file."""
    tables = (
        pq.read_table(pa.BufferReader(content))
        for content in data_files(folder).values()
    )
    return [table.column(column).to_pylist() for table in tables]


def random_events(seed: int, count: int = 300) -> list[tuple]:
    """Generate a shuffled six-day log with a hot key, a null key, invalid ops and duplicates."""
    rng = random.Random(seed)
    keys = ["busy"] * 12 + [None, "a", "A", "a ", *map(str, range(20))]
    rows = []
    for i in range(count):
        # Use few distinct timestamps and positions so that many events differ only by file name.
        time = datetime(
            2024, 3, rng.choice([7, 8, 10, 11, 12]), rng.choice([0, 2, 23]), 30
        )
        position = rng.choice([None, 0, 1, 9_999, 10_000, 10_001, 250_000, 250_001])
        op = rng.choice([*"LIIUUUUDDS", "u", None])
        row = make_event(
            rng.choice(keys), op, time, str(rng.randrange(4)), position, f"{i}.csv"
        )
        rows += [row] * rng.choice([1, 1, 1, 3])
    rng.shuffle(rows)
    return rows


def sort_by_change_order(events: Iterable[tuple]) -> list[tuple]:
    """Return the distinct :func:`make_event` rows that have a sequence number, oldest first."""
    return sorted({row for row in events if row[4]}, key=lambda row: (row[4], row[3]))


def replayed(events: Iterable[tuple], as_of_date: date = date.max) -> dict:
    """Replay events through ``as_of_date`` in plain Python and return each live key's value."""
    state = {}
    for key, value, op, *_, year, month, day in sort_by_change_order(events):
        if date(year, month, day) <= as_of_date:
            state[key] = value
            if op not in ("L", "S", "I", "U"):
                del state[key]
    return state


def get_physical_plan(df: DataFrame) -> str:
    """Return the physical plan printed by ``explain``."""
    with redirect_stdout(StringIO()) as output:
        df.explain()
    return output.getvalue()


def max_partition_rows(df: DataFrame) -> int:
    """Return the row count of the largest partition."""
    return max(
        collect_row_counts(df.select(spark_partition_id().alias("task"))).values()
    )


class SimulatedJobFailure(Exception):
    """Raised to simulate a job being killed."""


@contextmanager
def stopping_in(owner: object, method: str, after_calls: int = 0) -> Iterator[None]:
    """Patch a method to fail after ``after_calls`` calls and assert the block hits the failure."""
    original = getattr(owner, method)
    call_counter = itertools.count()

    def inject_failure(*args, **kwargs):
        if next(call_counter) < after_calls:
            return original(*args, **kwargs)
        raise SimulatedJobFailure

    with mock.patch.object(owner, method, inject_failure):
        try:
            yield
        except* SimulatedJobFailure:
            pass
        else:
            raise AssertionError(f"the job never reached {method}")
