"""The ``varve`` CLI for running data lake jobs and reports from a scheduler or shell."""

import argparse
import json
import logging
from collections.abc import Sequence
from dataclasses import asdict, fields
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from varve.operators import (
    activity,
    compare,
    history,
    inventory,
    log_audit,
    staging_audit,
)
from varve.operators.keys import keys_of
from varve.plans import maintenance
from varve.plans.daily import run_day
from varve.plans.erasure import erase_subject
from varve.plans.ingest import ingest
from varve.plans.parallel import MAX_CONCURRENT_TABLES
from varve.plans.restate import restate
from varve.plans.snapshot import SnapshotOptions, backfill, catch_up, snapshot_zone
from varve.plans.sweep import sweep
from varve.session import build_session
from varve.sources.event_log import EventLog
from varve.sources.registry import read_registry
from varve.sources.scratch import release_scratch
from varve.sources.snapshot_store import SnapshotStore
from varve.sources.staging import MAX_UNSPLIT_FILE_BYTES, StagingZone
from varve.sources.zones import LogZone, SnapshotZone
from varve.streaming.files import stream_into_logs
from varve.streaming.runner import StreamRun

STAGING_REPORTS = {
    "problems": staging_audit.find_problems,
    "layouts": staging_audit.header_layouts,
    "renamed-columns": staging_audit.renamed_columns,
    "full-loads": staging_audit.load_completeness,
    "late-files": staging_audit.late_files,
    "resent-files": staging_audit.resent_files,
    "delivery-lag": staging_audit.delivery_lag,
    "overlap": staging_audit.losses_by_overlap,
}
_METADATA_ONLY_REPORTS = {"late-files", "delivery-lag"}
LOG_REPORTS = {
    "history": history.version_history,
    "column-changes": history.column_changes,
    "net-changes": history.net_changes_by_day,
    "row-balance": history.row_balance_by_day,
    "hidden-rows": history.hidden_rows,
    "busiest-keys": activity.busiest_keys_by_day,
    "implausible-ops": log_audit.implausible_ops,
    "key-variants": log_audit.key_variants,
    "lost-changes": compare.changes_lost_before_reload,
}
INVENTORY_REPORTS = {
    "tables": lambda df, args: inventory.log_tables(df, args.logs, args.snapshots),
    "run-plan": lambda df, args: inventory.run_plan(
        df, args.logs, args.snapshots, args.date
    ),
    "small-files": lambda df, args: inventory.fragmented_folders(df, args.logs),
    "calendar": lambda df, args: inventory.calendar_gaps(df, args.snapshots, args.date),
    "retention": lambda df, args: inventory.retention_verdicts(df, args.snapshots),
    "growth": lambda df, args: inventory.growth_forecast(df, args.snapshots, args.date),
    "leftovers": lambda df, args: inventory.leftovers(df, args.logs, args.snapshots),
}

_DATE_KWARGS = {"type": date.fromisoformat, "metavar": "YYYY-MM-DD"}
_FLAG_KWARGS = {"action": "store_true"}
_OPTIONS = {
    "staging": {"required": True, "help": "root of the staged CSV files"},
    "logs": {"required": True, "help": "root of the event logs"},
    "snapshots": {"required": True, "help": "root of the snapshots"},
    "registry": {"required": True, "help": "CSV file of each table's key columns"},
    "table": {"required": True, "help": "table path, such as DB/SCHEMA/TABLE"},
    "listing": {"required": True, "help": "Parquet table of the lake's objects"},
    "files": {
        "required": True,
        "help": "Parquet table with a file_path column, such as a report",
    },
    "checkpoint": {"required": True, "help": "shared folder for the stream's progress"},
    "archive": {
        "required": True,
        "help": "root for the staged files that are wholly logged",
    },
    "quarantine": {
        "required": True,
        "help": "root for the staged files with bad names",
    },
    "column": {
        "required": True,
        "type": str.lower,
        "help": "column that names the subject",
    },
    "value": {"required": True, "help": "the subject's value in that column"},
    "link": {
        "required": True,
        "type": str.lower,
        "help": "column that ties other rows to its",
    },
    "before": {
        "required": True,
        **_DATE_KWARGS,
        "help": "first day that is left alone",
    },
    "date": {
        **_DATE_KWARGS,
        "default": date.today(),
        "help": "the run date (default: today)",
    },
    "recorded-as": {"help": "staging root to record in the logs, if not the real one"},
    "whole-file-bytes": {
        "type": int,
        "default": MAX_UNSPLIT_FILE_BYTES,
        "help": "cut up larger files",
    },
    "under": {"default": "", "help": "confine the run to a database, schema or table"},
    "settle-seconds": {
        "type": float,
        "default": 0,
        "help": "leave younger files for later",
    },
    "tables-at-once": {
        "type": int,
        "default": MAX_CONCURRENT_TABLES,
        "help": "tables run in parallel",
    },
    "overlap-days": {
        "type": int,
        "default": 0,
        "help": "earlier log days to apply again",
    },
    "rebuild": {**_FLAG_KWARGS, "help": "ignore yesterday's snapshot"},
    "from-latest-reload": {
        **_FLAG_KWARGS,
        "help": "rebuild from the last full load on",
    },
    "skip-later-days": {
        **_FLAG_KWARGS,
        "help": "leave events after the run date out of a rebuild",
    },
    "every": {"help": "keep running at this interval, such as '1 minute'"},
    "out": {
        "help": "new folder for the whole result as Parquet (default: show its first rows)"
    },
}
_STAGING_OPTIONS = "staging recorded-as whole-file-bytes"
_INGEST_OPTIONS = f"{_STAGING_OPTIONS} logs settle-seconds tables-at-once"
_SNAPSHOT_OPTIONS = (
    "snapshots registry date overlap-days rebuild from-latest-reload skip-later-days"
)
_SINGLE_TABLE_OPTIONS = "logs snapshots registry table"


class Commands:
    """Subcommand handlers. Each handler's docstring is also its ``--help`` text."""

    def __init__(self, spark: SparkSession, args: argparse.Namespace):
        self.spark = spark
        self.args = args

    def ingest(self) -> dict:
        """Append the new staged files of every table to its event log."""
        return asdict(
            ingest(self._staging(), self._logs(), self.args.under, **self._pace())
        )

    def snapshot(self) -> dict:
        """Write the run date's snapshot of every logged table."""
        return snapshot_zone(*self._snapshot_run(), self.args.tables_at_once)

    def run_day(self) -> dict:
        """Ingest all staged files, then snapshot every table."""
        return asdict(run_day(self._staging(), *self._snapshot_run(), **self._pace()))

    def follow(self) -> None:
        """Ingest staged files as a stream, each when it has landed."""
        run_config = StreamRun(self.args.checkpoint, self.args.every)
        stream_into_logs(self._staging(), self._logs(), run_config).awaitTermination()

    def sweep(self) -> DataFrame:
        """Move wholly logged files to an archive, and badly named ones to a quarantine."""
        roots = self.args.archive, self.args.quarantine
        return sweep(self._staging(), self._logs(), *roots, **self._pace())

    def backfill(self) -> list[date]:
        """Write a table's snapshot for every day of its log."""
        return backfill(self._log(), self._store(), self._keys())

    def catch_up(self) -> list[date]:
        """Roll a table's last snapshot forward over the nights that were missed."""
        return catch_up(self._log(), self._store(), self._keys(), self.args.date)

    def restate(self) -> DataFrame:
        """Rewrite the snapshots that a table's late files correct, ingesting those that are new."""
        zones = self._staging(), self._logs(), self._snapshots()
        return restate(*zones, self.args.table, self._required_keys())

    def compact(self) -> list[date]:
        """Rewrite a log's changed days into few ordered files, with each row once."""
        return maintenance.compact(self._log())

    def retain(self) -> list[date]:
        """Collapse a log's old history to one event per key."""
        return maintenance.apply_retention(
            self._log(), self._required_keys(), self.args.before
        )

    def purge(self) -> DataFrame:
        """Erase a table's long-deleted keys from its log and its snapshots."""
        keys = self._required_keys()
        cutoff_date = self.args.before
        return maintenance.purge_deleted_keys(
            self._log(), self._store(), keys, cutoff_date
        )

    def retract(self) -> DataFrame:
        """Take the records of some files out of a table's log and its snapshots."""
        files_df = self.spark.read.parquet(self.args.files)
        return maintenance.retract_files(
            self._log(), self._store(), self._keys(), files_df
        )

    def erase(self) -> DataFrame:
        """Erase a subject and the rows linked to it from all tables, and bar them from ingests."""
        zones = (self._staging(), self._logs(), self._snapshots())
        args = self.args
        return erase_subject(
            *zones, args.column, args.value, args.link, args.tables_at_once
        )

    def verify(self) -> DataFrame:
        """List where a table's stored snapshots disagree with its log."""
        keys = self._required_keys()
        return compare.detect_snapshot_drift(
            self._log().read(), self._store().read(), keys
        )

    def staging_report(self) -> DataFrame:
        """Report on the staged files."""
        staging = self._staging()
        report_name = self.args.report
        read_files = (
            staging.manifest
            if report_name in _METADATA_ONLY_REPORTS
            else staging.contents
        )
        return STAGING_REPORTS[report_name](read_files(self.args.under))

    def log_report(self) -> DataFrame:
        """Report on the event log of a keyed table."""
        return LOG_REPORTS[self.args.report](self._log().read(), self._required_keys())

    def inventory_report(self) -> DataFrame:
        """Report on a listing of the lake's objects."""
        listing_df = self.spark.read.parquet(self.args.listing)
        return INVENTORY_REPORTS[self.args.report](listing_df, self.args)

    def _staging(self) -> StagingZone:
        args = self.args
        return StagingZone(
            self.spark, args.staging, args.recorded_as, args.whole_file_bytes
        )

    def _logs(self) -> LogZone:
        return LogZone(self.spark, self.args.logs)

    def _snapshots(self) -> SnapshotZone:
        return SnapshotZone(self.spark, self.args.snapshots)

    def _log(self) -> EventLog:
        log = self._logs().table(self.args.table)
        if not log.has_data():
            raise SystemExit(f"there is no event log at {log.location}")
        return log

    def _store(self) -> SnapshotStore:
        return self._snapshots().table(self.args.table)

    def _registry(self) -> DataFrame:
        return read_registry(self.spark, self.args.registry)

    def _keys(self) -> list[str]:
        return keys_of([self.args.table], self._registry())[self.args.table]

    def _required_keys(self) -> list[str]:
        if keys := self._keys():
            return keys
        raise SystemExit(f"{self.args.registry} has no key for {self.args.table}")

    def _pace(self) -> dict:
        return {
            name: getattr(self.args, name)
            for name in ("settle_seconds", "tables_at_once")
        }

    def _snapshot_run(
        self,
    ) -> tuple[LogZone, SnapshotZone, DataFrame, date, SnapshotOptions]:
        options = SnapshotOptions(
            *(getattr(self.args, f.name) for f in fields(SnapshotOptions))
        )
        return (
            self._logs(),
            self._snapshots(),
            self._registry(),
            self.args.date,
            options,
        )


_OPTIONS_BY_COMMAND = {
    Commands.ingest: f"{_INGEST_OPTIONS} under",
    Commands.snapshot: f"logs {_SNAPSHOT_OPTIONS} tables-at-once",
    Commands.run_day: f"{_INGEST_OPTIONS} {_SNAPSHOT_OPTIONS}",
    Commands.follow: f"{_STAGING_OPTIONS} logs checkpoint every",
    Commands.sweep: f"{_INGEST_OPTIONS} archive quarantine out",
    Commands.backfill: _SINGLE_TABLE_OPTIONS,
    Commands.catch_up: f"{_SINGLE_TABLE_OPTIONS} date",
    Commands.restate: f"{_STAGING_OPTIONS} {_SINGLE_TABLE_OPTIONS} out",
    Commands.compact: "logs table",
    Commands.retain: "logs registry table before",
    Commands.purge: f"{_SINGLE_TABLE_OPTIONS} before out",
    Commands.retract: f"{_SINGLE_TABLE_OPTIONS} files out",
    Commands.erase: f"{_STAGING_OPTIONS} logs snapshots column value link tables-at-once out",
    Commands.verify: f"{_SINGLE_TABLE_OPTIONS} out",
    Commands.staging_report: f"{_STAGING_OPTIONS} under out",
    Commands.log_report: "logs registry table out",
    Commands.inventory_report: "listing logs snapshots date out",
}
# Rerunning these jobs cannot reproduce their reports, so the full report must be saved.
_ONE_TIME_REPORT_COMMANDS = {"sweep", "restate", "purge", "retract", "erase"}
_REQUIRED_OUT_OPTION = {
    "out": {"required": True, "help": "new folder for the report as Parquet"}
}
_REPORTS_BY_COMMAND = {
    Commands.staging_report: STAGING_REPORTS,
    Commands.log_report: LOG_REPORTS,
    Commands.inventory_report: INVENTORY_REPORTS,
}


def build_parser() -> argparse.ArgumentParser:
    """Build the argument parser for all subcommands and their options."""
    parser = argparse.ArgumentParser("varve", description="Keep a change-data lake.")
    subparsers = parser.add_subparsers(dest="name", required=True, metavar="COMMAND")
    for command, options in _OPTIONS_BY_COMMAND.items():
        name = command.__name__.replace("_", "-")
        summary = command.__doc__
        subparser = subparsers.add_parser(name, help=summary, description=summary)
        subparser.set_defaults(command=command)
        if command in _REPORTS_BY_COMMAND:
            subparser.add_argument("report", choices=_REPORTS_BY_COMMAND[command])
        option_specs = (
            _OPTIONS | _REQUIRED_OUT_OPTION
            if name in _ONE_TIME_REPORT_COMMANDS
            else _OPTIONS
        )
        for option in options.split():
            subparser.add_argument(f"--{option}", **option_specs[option])
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run a subcommand, then print its summary as JSON or show or save its report."""
    args = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("varve").setLevel(logging.INFO)
    try:
        result = args.command(Commands(build_session(f"varve {args.name}"), args))
        if isinstance(result, DataFrame):
            _output_report(result, args.out)
        elif result is not None:
            print(json.dumps(result, default=str))
    finally:
        release_scratch()


def _output_report(report_df: DataFrame, output_path: str | None) -> None:
    if output_path:
        report_df.write.parquet(output_path)
    else:
        report_df.show(truncate=100)
