"""Daily pipeline: ingest staged files, then snapshot each table."""

from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame

from varve.operators.keys import keys_of
from varve.plans.ingest import IngestReport, ingest_run
from varve.plans.parallel import MAX_CONCURRENT_TABLES, for_each_table
from varve.plans.snapshot import DEFAULT_OPTIONS, SnapshotOptions, snapshot_table
from varve.sources.staging import StagingZone
from varve.sources.zones import LogZone, SnapshotZone


@dataclass(frozen=True)
class DailyReport:
    """The ingest report and the snapshot mode used for each table."""

    ingested: IngestReport
    snapshot_modes: dict[str, str]


def run_day(
    staging: StagingZone,
    logs: LogZone,
    snapshots: SnapshotZone,
    registry: DataFrame,
    run_date: date,
    options: SnapshotOptions = DEFAULT_OPTIONS,
    settle_seconds: float = 0,
    tables_at_once: int = MAX_CONCURRENT_TABLES,
) -> DailyReport:
    """Ingest all staged files and snapshot every new and existing table for the run date.

    Each table's snapshot starts as soon as its own ingest completes, so a slow or failing table
    does not block the others. Both stages are idempotent: rerun the job to recover from a failure.
    """
    with ingest_run(
        staging.listing(settle_seconds=settle_seconds), staging, logs
    ) as run:
        staged_paths = run.backlog.table_paths
        table_paths = list(dict.fromkeys([*staged_paths, *logs.table_paths()]))
        keys_by_table = keys_of(table_paths, registry)
        snapshot_modes = {}

        def ingest_and_snapshot(path: str) -> None:
            if path in staged_paths:
                run.append(path)
            log = logs.table(path)
            store = snapshots.table(path)
            if log.has_data():
                snapshot_modes[path] = snapshot_table(
                    log, store, keys_by_table[path], run_date, options
                )

        results = for_each_table(
            logs.spark, table_paths, ingest_and_snapshot, tables_at_once
        )
    results.or_raise()
    return DailyReport(run.report, snapshot_modes)
