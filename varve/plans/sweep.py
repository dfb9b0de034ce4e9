"""Move processed files out of the staging zone, so listing cost scales with new files only."""

from os import PathLike
from urllib.parse import urlsplit

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    count,
    create_map,
    isnotnull,
    isnull,
    lit,
    when,
)

from varve.functions.events import DAY_COLUMNS, EVENT_ID, FILENAME
from varve.functions.lake_paths import path_relative_to
from varve.operators.frames import union_by_name
from varve.plans.backlog import Backlog, backlog_of
from varve.plans.parallel import MAX_CONCURRENT_TABLES, for_each_table
from varve.sources.bar_list import BLOCKED_COLUMN
from varve.sources.scratch import materialize, workspace
from varve.sources.staging import FILE_VERSION_COLUMNS, StagingZone
from varve.sources.storage import Location
from varve.sources.zones import LogZone

ARCHIVED = "archived"
QUARANTINED = "quarantined"
KEPT = "kept"

_COUNT_COLUMNS = ("record_count", "missing_records")


def sweep(
    staging: StagingZone,
    logs: LogZone,
    archive: str | PathLike,
    quarantine: str | PathLike,
    settle_seconds: float = 0,
    tables_at_once: int = MAX_CONCURRENT_TABLES,
) -> DataFrame:
    """Archive fully ingested files and quarantine files with invalid names.

    Each file is reconciled against the log itself, not the ledger. Records that were blocked, or
    removed from the log by a job, do not count as missing. Files are only ever renamed, so an
    interrupted run loses none and a rerun moves the rest. Both target directories must be outside
    the staging zone but on the same storage system.

    Returns each file's ``record_count``, ``missing_records``, ``outcome`` and ``final_path``.
    """
    target_roots = {
        ARCHIVED: _resolve_sibling_folder(staging, archive),
        QUARANTINED: _resolve_sibling_folder(staging, quarantine),
    }
    with (
        backlog_of(staging, staging.listing(settle_seconds=settle_seconds)) as backlog,
        workspace(staging.spark, "sweep") as scratch_dir,
    ):
        count_results = for_each_table(
            staging.spark,
            backlog.table_paths,
            lambda path: _count_records(backlog, logs, path, scratch_dir),
            tables_at_once,
        )
        files = materialize(
            _classify_file_outcomes(
                backlog.manifest, list(count_results.or_raise().values())
            )
        )
    target_root = create_map(
        *(lit(part) for entry in target_roots.items() for part in entry)
    )[files.outcome]
    moved_files = staging.move_out(
        files.withColumn("target_root", target_root).dropna(subset="target_root")
    )
    target_path = concat(
        target_root,
        lit("/"),
        path_relative_to(staging.recorded_as, files.file_path),
        "suffix",
    )
    return files.join(moved_files, "file_path", "left").select(
        "file_path",
        "table_path",
        "size_bytes",
        *_COUNT_COLUMNS,
        when(isnull("suffix"), KEPT).otherwise(files.outcome).alias("outcome"),
        coalesce(target_path, "file_path").alias("final_path"),
    )


def _resolve_sibling_folder(staging: StagingZone, folder: str | PathLike) -> str:
    location = Location(staging.spark, folder)
    is_inside_staging = f"{location.qualified}/".startswith(
        f"{staging.root.qualified}/"
    )
    if (
        is_inside_staging
        or urlsplit(location.qualified).scheme
        != urlsplit(staging.root.qualified).scheme
    ):
        raise ValueError(f"{folder} must lie outside {staging.root}, in the same store")
    return location.qualified


def _count_records(
    backlog: Backlog, logs: LogZone, table_path: str, scratch_dir: Location
) -> DataFrame:
    """Return each file's ``record_count`` and ``missing_records`` as separate rows."""
    log = logs.table(table_path)
    events = logs.barred.mark(backlog.events(table_path))
    records = materialize(
        events.select(*EVENT_ID, *DAY_COLUMNS, BLOCKED_COLUMN), scratch_dir
    )
    with log.lock():
        log.require_whole()
        missing_records = backlog.unlogged(
            records.filter(~col(BLOCKED_COLUMN)), table_path, log
        )
        count_dfs = (
            df.groupBy(col(FILENAME).alias("file_path")).agg(count("*").alias(name))
            for name, df in zip(_COUNT_COLUMNS, (records, missing_records))
        )
        return materialize(union_by_name(count_dfs), scratch_dir)


def _classify_file_outcomes(
    manifest: DataFrame, count_dfs: list[DataFrame]
) -> DataFrame:
    metadata_columns = [*FILE_VERSION_COLUMNS[1:], "table_path"]
    default_count = when(isnotnull("stamp"), lit(0).cast("long"))
    files = manifest.select(
        "file_path",
        *metadata_columns,
        *(default_count.alias(name) for name in _COUNT_COLUMNS),
    )
    by_file = union_by_name([files, *count_dfs]).groupBy("file_path")
    missing_count = col("missing_records")
    return by_file.agg(
        *(F.max(name).alias(name) for name in (*metadata_columns, *_COUNT_COLUMNS))
    ).withColumn(
        "outcome",
        when(missing_count == 0, ARCHIVED)
        .when(missing_count > 0, KEPT)
        .otherwise(QUARANTINED),
    )
