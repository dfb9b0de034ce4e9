"""Ledger of the staged files that ingestion has already processed."""

from collections.abc import Sequence
from datetime import UTC, datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col
from pyspark.sql.types import StructType

from varve.operators.frames import create_empty_df
from varve.sources.scratch import materialize
from varve.sources.staging import FILE_VERSION_COLUMNS
from varve.sources.storage import Location

CONSUMED, QUARANTINED = "consumed", "quarantined"

_SCHEMA = "file_path string, size_bytes long, modified_ms long, table_path string, status string"


class Ledger:
    """Tracks processed files instead of deleting them, so the staging zone can stay read-only.

    Each run writes its own directory, and only after its events are in the logs. Runs therefore
    never conflict, and a lost entry only causes a file to be reprocessed. The directories are
    partitioned by the modification date of their newest file, so checking recent files does not
    slow down as the ledger grows.
    """

    def __init__(self, location: Location):
        self.location = location

    def read(self) -> DataFrame:
        """Return all entries, each with the status ``consumed`` or ``quarantined``."""
        return self._entries(list(self.location.glob("*")))

    def quarantined(self) -> DataFrame:
        """Return the files that were quarantined unread because of their names."""
        return (
            self.read().filter(col("status") == QUARANTINED).drop("status").distinct()
        )

    def unseen(self, files_df: DataFrame, scratch: Location | None = None) -> DataFrame:
        """Return the files not yet in the ledger. A modified or redelivered file counts as new."""
        dates = list(self.location.glob("*"))
        if len(dates) > 1:
            files_df = materialize(files_df, scratch)
            min_date = _epoch_ms_to_date(
                files_df.agg(F.min("modified_ms")).first()[0] or 0
            )
            dates = [day for day in dates if day >= min_date]
        return (
            files_df.join(self._entries(dates), FILE_VERSION_COLUMNS, "left_anti")
            if dates
            else files_df
        )

    def record(self, files_df: DataFrame, max_modified_ms: int) -> None:
        """Record files modified up to the given time, with their ``table_path`` and ``status``."""
        entries_df = files_df.select(
            *FILE_VERSION_COLUMNS, "table_path", "status"
        ).hint("rebalance")
        entries_df.write.parquet(
            (self.location / _epoch_ms_to_date(max_modified_ms)).fresh_child("run").path
        )

    def _entries(self, dates: Sequence[str]) -> DataFrame:
        spark = self.location.spark
        if not dates:
            return create_empty_df(spark, StructType.fromDDL(_SCHEMA))
        paths = ((self.location / day).escaped for day in dates)
        return spark.read.schema(_SCHEMA).parquet(*paths, recursiveFileLookup=True)


def _epoch_ms_to_date(epoch_ms: int) -> str:
    return datetime.fromtimestamp(epoch_ms // 1000, UTC).date().isoformat()
