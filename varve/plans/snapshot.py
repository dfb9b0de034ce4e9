"""Build daily snapshots from the event logs."""

import logging
from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date, timedelta
from itertools import batched, takewhile

from pyspark.sql import DataFrame

from varve.functions.events import event_date, has_sequence
from varve.operators.keys import keys_of
from varve.operators.snapshots import (
    replay_log,
    build_daily_snapshots,
    replay_log_deduplicated,
    filter_since_latest_reload,
)
from varve.plans.parallel import MAX_CONCURRENT_TABLES, for_each_table
from varve.sources.event_log import EventLog
from varve.sources.scans import with_sized_shuffle_partitions
from varve.sources.snapshot_store import SnapshotStore
from varve.sources.zones import LogZone, SnapshotZone

INCREMENTAL, REBUILD = "incremental", "rebuild"
DATES_PER_PASS = 60

_ONE_DAY = timedelta(days=1)

logger = logging.getLogger(__name__)


@dataclass(frozen=True)
class SnapshotOptions:
    """Options that control which events a snapshot includes.

    Attributes:
        overlap_days: Lookback window that an incremental run reprocesses to pick up late-arriving
            events. Reprocessing does not create duplicates.
        rebuild: Ignore the previous day's snapshot, e.g. after a very late file.
        from_latest_reload: Rebuild from the latest full load onward, dropping keys missing from it.
        skip_later_days: Exclude events after the run date from a rebuild, e.g. when rerunning a
            past date. By default a rebuild uses the full log.
    """

    overlap_days: int = 0
    rebuild: bool = False
    from_latest_reload: bool = False
    skip_later_days: bool = False


DEFAULT_OPTIONS = SnapshotOptions()


def snapshot_zone(
    logs: LogZone,
    snapshots: SnapshotZone,
    registry: DataFrame,
    run_date: date,
    options: SnapshotOptions = DEFAULT_OPTIONS,
    tables_at_once: int = MAX_CONCURRENT_TABLES,
) -> dict[str, str]:
    """Snapshot every table in the log zone for the run date and return each table's mode."""
    keys_by_table = keys_of(logs.table_paths(), registry)

    def write_snapshot(path: str) -> str:
        log = logs.table(path)
        store = snapshots.table(path)
        return snapshot_table(log, store, keys_by_table[path], run_date, options)

    return for_each_table(
        logs.spark, sorted(keys_by_table), write_snapshot, tables_at_once
    ).or_raise()


def snapshot_table(
    log: EventLog,
    store: SnapshotStore,
    keys: Sequence[str],
    run_date: date,
    options: SnapshotOptions = DEFAULT_OPTIONS,
) -> str:
    """Write one table's snapshot for the run date, overwriting only that partition.

    If the previous day's snapshot is non-empty, the run is ``incremental`` and reads only that
    snapshot and the run date's events. Otherwise it is a ``rebuild`` from the log. Returns the
    mode. Ingests can run concurrently; events appended after the start are left to a later run.
    """
    with log.reader_lock(), store.lock():
        base_snapshot = _read_base_snapshot(store, run_date, options)
        if base_snapshot is None:
            events = _read_events_for_rebuild(log, run_date, options)
        else:
            start_date = run_date - options.overlap_days * _ONE_DAY
            events = log.read_between_appends(_date_range(start_date, run_date))
        if options.overlap_days and not keys:
            snapshot_df = replay_log_deduplicated(events, base_snapshot)
        else:
            snapshot_df = replay_log(events, keys, base_snapshot)
        if missing_keys := [name for name in keys if name not in snapshot_df.columns]:
            logger.warning(
                "%s lacks the key columns %s, taken as null", log.location, missing_keys
            )
        if keys or options.overlap_days:
            snapshot_df = with_sized_shuffle_partitions(
                snapshot_df, events, base_snapshot
            )
        store.write(snapshot_df, run_date, keys)
    mode = REBUILD if base_snapshot is None else INCREMENTAL
    logger.info("Wrote %s for %s (%s)", store.location, run_date, mode)
    return mode


def backfill(
    log: EventLog,
    store: SnapshotStore,
    keys: Sequence[str],
    through: date | None = None,
    dates_per_pass: int = DATES_PER_PASS,
) -> list[date]:
    """Write a snapshot for every day from the log's first event to its last, or to ``through``.

    Writing starts at the first incomplete date, so an interrupted backfill resumes where it left
    off. Returns the dates written.
    """
    with log.reader_lock(), store.lock():
        with log.lock():
            log_dates = log.dates()
            start_date = _find_first_day_with_events(log, log_dates)
            end_date = through or _find_first_day_with_events(log, log_dates[::-1])
        all_dates = _date_range(start_date, end_date) if start_date else []
        complete_dates = set(store.complete_dates())
        resume_index = len(
            list(takewhile(lambda day: day in complete_dates, all_dates))
        )
        base_date = all_dates[resume_index - 1] if resume_index else None
        return _roll_forward(
            log, store, keys, base_date, all_dates[resume_index:], dates_per_pass
        )


def catch_up(
    log: EventLog,
    store: SnapshotStore,
    keys: Sequence[str],
    run_date: date,
    dates_per_pass: int = DATES_PER_PASS,
) -> list[date]:
    """Roll the latest non-empty snapshot forward to the run date and return the dates written.

    Only log partitions after that snapshot are read. Writes nothing if there is no such snapshot.
    """
    with log.reader_lock(), store.lock():
        for base_date in reversed(store.complete_dates()):
            if base_date < run_date and not store.state_on(base_date).isEmpty():
                dates = _date_range(base_date + _ONE_DAY, run_date)
                return _roll_forward(log, store, keys, base_date, dates, dates_per_pass)
    return []


def _roll_forward(
    log: EventLog,
    store: SnapshotStore,
    keys: Sequence[str],
    base_date: date | None,
    dates: list[date],
    dates_per_pass: int,
) -> list[date]:
    """Write snapshots in batches of dates, one shuffle each. A failure loses at most one batch."""
    for batch_dates in batched(dates, dates_per_pass):
        base_snapshot = store.state_on(base_date) if base_date else None
        events = log.read_between_appends(batch_dates)
        snapshots_df = with_sized_shuffle_partitions(
            build_daily_snapshots(events, keys, batch_dates, base_snapshot),
            events,
            base_snapshot,
        )
        store.write_dates(snapshots_df, batch_dates, keys)
        base_date = batch_dates[-1]
    return dates


def _find_first_day_with_events(log: EventLog, dates: Sequence[date]) -> date | None:
    """Return the first of ``dates`` that has events, ignoring rows without a sequence number."""
    for day in dates:
        if not log.read_system_columns([day]).filter(has_sequence()).isEmpty():
            return day
    return None


def _read_base_snapshot(
    store: SnapshotStore, run_date: date, options: SnapshotOptions
) -> DataFrame | None:
    if options.rebuild or options.from_latest_reload:
        return None
    base_snapshot = store.state_on(run_date - _ONE_DAY)
    return None if base_snapshot.isEmpty() else base_snapshot


def _read_events_for_rebuild(
    log: EventLog, run_date: date, options: SnapshotOptions
) -> DataFrame:
    events = log.read_between_appends()
    if options.skip_later_days:
        events = events.filter(event_date() <= run_date)
    return filter_since_latest_reload(events) if options.from_latest_reload else events


def _date_range(start_date: date, end_date: date) -> list[date]:
    return [
        start_date + offset * _ONE_DAY
        for offset in range((end_date - start_date).days + 1)
    ]
