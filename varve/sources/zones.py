"""The event-log and snapshot zones: one directory per table, at the same path in each zone."""

from concurrent.futures import ThreadPoolExecutor
from itertools import chain, compress
from os import PathLike

from pyspark.sql import SparkSession

from varve.sources.bar_list import Blocklist
from varve.sources.dated_table import (
    TEMP_DIR_PREFIXES,
    ROWS_PER_FILE,
    DatePartitionedTable,
)
from varve.sources.event_log import EventLog
from varve.sources.ledger import Ledger
from varve.sources.snapshot_store import SnapshotStore
from varve.sources.storage import Location

_MAX_CONCURRENT_LISTINGS = 16

# Internal directories stored alongside the data. Any other name could be a table.
_INTERNAL_FOLDERS = {
    "_barred",
    "_ingests",
    "_ledger",
    "_locks",
    "_removed",
    "_restated",
}


class _Zone[Table: DatePartitionedTable]:
    table_type: type[Table]

    def __init__(
        self,
        spark: SparkSession,
        root: str | PathLike,
        rows_per_file: int = ROWS_PER_FILE,
    ):
        self.spark = spark
        self.root = Location(spark, root)
        self.rows_per_file = rows_per_file

    def table(self, table_path: str) -> Table:
        """Return the table at ``db/schema/table``, whether or not it has been written yet."""
        return self.table_type(self.root / table_path, self.rows_per_file)

    def table_paths(self) -> list[str]:
        """List the paths of all tables with data files, at any depth.

        The search stops at each table's first data file, so its cost scales with the number of
        tables rather than the number of files.
        """
        paths, level = [], self._subfolders("")
        with ThreadPoolExecutor(_MAX_CONCURRENT_LISTINGS) as pool:
            while level:
                paths += compress(
                    level, pool.map(lambda path: self.table(path).has_data(), level)
                )
                level = list(
                    chain(*pool.map(lambda path: self._subfolders(f"{path}/"), level))
                )
        return sorted(paths)

    def _subfolders(self, prefix: str) -> list[str]:
        excluded_prefixes = (
            *TEMP_DIR_PREFIXES,
            f"{self.table_type.partition_columns[0]}=",
        )
        names = {
            entry.name for entry in (self.root / prefix).entries() if entry.is_folder
        }
        return [
            prefix + name
            for name in names - _INTERNAL_FOLDERS
            if not name.startswith(excluded_prefixes)
        ]


class LogZone(_Zone[EventLog]):
    """The event logs of all tables, and the ledger of ingested files."""

    table_type = EventLog

    @property
    def ledger(self) -> Ledger:
        """The ledger of staged files that were ingested into this zone or quarantined."""
        return Ledger(self.root / "_ledger")

    @property
    def barred(self) -> Blocklist:
        """The blocklist of values excluded from ingestion into this zone."""
        return Blocklist(self.root / "_barred")

    @property
    def ingest_runs(self) -> Location:
        """The directory holding the file lists of in-progress and interrupted ingest runs."""
        return self.root / "_ingests"


class SnapshotZone(_Zone[SnapshotStore]):
    """The daily snapshots of all tables."""

    table_type = SnapshotStore
