"""Ingest files from the staging zone into the event logs."""

import logging
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from threading import Lock

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from varve.operators.frames import union_by_name
from varve.operators.manifest import parse_file_paths, filter_valid_files
from varve.plans.backlog import Backlog
from varve.plans.parallel import MAX_CONCURRENT_TABLES, for_each_table
from varve.sources.event_log import EventLog
from varve.sources.scratch import workspace
from varve.sources.staging import StagingZone
from varve.sources.zones import LogZone

logger = logging.getLogger(__name__)


@dataclass(frozen=True)
class IngestReport:
    """The number of files a run ingested per table, and the total it quarantined."""

    consumed_files: dict[str, int]
    quarantined_files: int


class IngestRun:
    """An in-progress ingest that the caller drives table by table.

    The run's manifest is stored in the log zone under ``name``, and each append is tagged with
    that name. An interrupted append counts as complete only once all its files are ingested.
    """

    def __init__(self, backlog: Backlog, logs: LogZone, name: str):
        self.backlog = backlog
        self.logs = logs
        self.name = name
        self.report = IngestReport(
            {}, sum(t.invalid_files for t in backlog.tables.values())
        )
        self.half_written: set[str] = set()
        self._recording, self._is_recorded = Lock(), False

    def append(self, table_path: str) -> None:
        """Append the new records from a table's staged files to its log."""
        log = self.logs.table(table_path)
        with log.lock():
            self.write(table_path, log, self.new_events(table_path, log))
        if len(self.report.consumed_files) == len(self.backlog.table_paths):
            self.record()

    def new_events(self, table_path: str, log: EventLog) -> DataFrame:
        """Return records that are neither blocked nor already ingested. Requires the log's lock."""
        if table_path not in self.backlog.table_paths:
            return log.read(dates=[])
        events = self.logs.barred.admit(self.backlog.events(table_path))
        return self.backlog.unlogged(events, table_path, log)

    def write(self, table_path: str, log: EventLog, events: DataFrame) -> None:
        """Append the result of :meth:`new_events`. Hold the log's lock across both calls."""
        if table_path not in self.backlog.table_paths:
            return
        self.half_written.add(table_path)
        log.append(events, gathered=True, source=self.name)
        self.half_written.remove(table_path)
        self._settle(table_path, log)
        file_count = self.report.consumed_files[table_path] = self.backlog.tables[
            table_path
        ].valid_files
        logger.info("Ingested %d files of %s", file_count, table_path)

    def record(self) -> None:
        """Record the files in the ledger, skipping tables whose append has not completed."""
        with self._recording:
            if not self._is_recorded:
                pending_tables = set(self.backlog.table_paths) - set(
                    self.report.consumed_files
                )
                self.backlog.enter_into(self.logs.ledger, but_tables=pending_tables)
                self._is_recorded = True

    def settle_idle_tables(self) -> None:
        """For tables with no new files, finalize interrupted appends that other runs completed."""
        if any(entry.name != self.name for entry in self.logs.ingest_runs.entries()):
            for table_path in set(self.logs.table_paths()) - set(
                self.backlog.table_paths
            ):
                if (log := self.logs.table(table_path)).unfinished_appends():
                    with log.lock():
                        self._settle(table_path, log)

    def _settle(self, table_path: str, log: EventLog) -> None:
        for run_name in log.unfinished_appends():
            if self._has_completed(run_name, table_path):
                log.finish_append(run_name)

    def _has_completed(self, run_name: str, table_path: str) -> bool:
        run_dir = self.logs.ingest_runs / run_name
        if not run_dir.exists():
            return False
        run_files = filter_valid_files(
            self.logs.spark.read.parquet(run_dir.escaped)
        ).alias("begun")
        ingested_files = union_by_name(
            [self.backlog.manifest, self.logs.ledger.read()]
        ).alias("done")
        is_same_file = col("done.file_path") == col("begun.file_path")
        join_condition = is_same_file & (
            col("done.modified_ms") >= col("begun.modified_ms")
        )
        return (
            run_files.filter(run_files.table_path == table_path)
            .join(ingested_files, join_condition, "left_anti")
            .isEmpty()
        )


@contextmanager
def ingest_run(
    listing: DataFrame, staging: StagingZone, logs: LogZone
) -> Iterator[IngestRun]:
    """Start an exactly-once ingest of the listed files that are not yet in the ledger.

    Files are recorded in the ledger after the last table's append, or otherwise at the end of the
    ``with`` block. A run can therefore be interrupted at any point, retried, or run concurrently
    with another.
    """
    run_dir = logs.ingest_runs.fresh_child("run")
    run = None
    try:
        with workspace(logs.spark, "listing") as scratch_dir:
            backlog = Backlog(
                staging, logs.ledger.unseen(listing, scratch_dir), run_dir
            )
        run = IngestRun(backlog, logs, run_dir.name)
        run.settle_idle_tables()
        yield run
        run.record()
    finally:
        if not (run and run.half_written):
            run_dir.remove()


def ingest(
    staging: StagingZone,
    logs: LogZone,
    under: str = "",
    kinds: Sequence[str] | None = None,
    settle_seconds: float = 0,
    tables_at_once: int = MAX_CONCURRENT_TABLES,
) -> IngestReport:
    """Append each staged table's new files to its log.

    Args:
        under: Limit the run to this database, schema or table path.
        kinds: Limit the run to these file kinds, such as ``full_load``.
        settle_seconds: Defer files modified within this many seconds to a later run. Use it where
            partially written files are visible; object stores do not need it.
    """
    listing = staging.listing(under, settle_seconds)
    if kinds:
        files = parse_file_paths(listing, staging.recorded_as)
        listing = files.filter(col("file_kind").isin(*kinds)).select(*listing.columns)
    return ingest_listed(listing, staging, logs, tables_at_once)


def ingest_listed(
    listing: DataFrame,
    staging: StagingZone,
    logs: LogZone,
    tables_at_once: int = MAX_CONCURRENT_TABLES,
) -> IngestReport:
    """Like :func:`ingest`, but for a given listing. A failing table does not block the others."""
    with ingest_run(listing, staging, logs) as run:
        results = for_each_table(
            logs.spark, run.backlog.table_paths, run.append, tables_at_once
        )
    results.or_raise()
    return run.report
