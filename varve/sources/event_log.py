"""Per-table event log of all ingested records, partitioned by event date."""

import secrets
from collections.abc import Iterable, Iterator, Sequence
from contextlib import AbstractContextManager, contextmanager
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, octet_length

from varve.functions.events import (
    CHANGE_ORDER,
    DAY_COLUMNS,
    EVENT_ID,
    FILENAME,
    LOG_SCHEMA,
    event_date,
    has_sequence,
)
from varve.operators import skew
from varve.operators.frames import union_by_name
from varve.sources.dated_table import DatePartitionedTable
from varve.sources.locks import table_lock

# Estimated size of an event ID in a hash table, excluding its file name.
_FIXED_BYTES_PER_ID = 200


class IncompleteIngestError(RuntimeError):
    """Raised when an append to a log was interrupted and no ingest has completed it yet."""


class EventLog(DatePartitionedTable):
    """Parquet partitioned by ``cdc_year``, ``cdc_month`` and ``cdc_day``, without zero padding."""

    partition_columns = DAY_COLUMNS
    system_schema = LOG_SCHEMA
    _folder_format = "cdc_year={0.year}/cdc_month={0.month}/cdc_day={0.day}"
    _folder_pattern = (
        r"cdc_year=([0-9]{1,4})/cdc_month=([0-9]{1,2})/cdc_day=([0-9]{1,2})"
    )
    _month_glob_format = "cdc_year=*{0.year}/cdc_month=*{0.month}/cdc_day=*"

    @staticmethod
    def row_date() -> Column:
        """Return the event date, which determines the partition even for late-arriving events."""
        return event_date()

    def append(
        self, events_df: DataFrame, gathered: bool = False, source: str = "rows"
    ) -> None:
        """Append events as new files, each sorted in change order. New columns are allowed.

        Events are rebalanced by date unless ``gathered`` indicates the caller has already done so.
        An interrupted append leaves the log marked incomplete until an append from the same
        ``source`` succeeds or :meth:`finish_append` is called for it.
        """
        writer = self._writer(
            events_df if gathered else self._gathered(events_df), CHANGE_ORDER
        )
        # Hadoop commits every task directory under _temporary/<attempt>. With the default attempt
        # ID of 0, that would include orphan files from a killed append and duplicate their records.
        writer = writer.option(
            "mapreduce.job.application.attempt.id", secrets.randbits(30) + 1
        )
        self._note(appends=sorted({*self.unfinished_appends(), source}))
        writer.parquet(self.location.path, mode="append")
        self.finish_append(source)

    def unfinished_appends(self) -> list[str]:
        """Return the sources of appends that started but have not completed."""
        return self._pending().get("appends", [])

    def finish_append(self, source: str) -> None:
        """Mark the append from ``source`` as complete, meaning all its events are in the log."""
        self._note(
            appends=[other for other in self.unfinished_appends() if other != source]
        )

    def remember_removed(self, events_df: DataFrame) -> None:
        """Record the IDs of events about to be deleted, so they are never re-ingested."""
        self._removed().append(
            events_df.filter(has_sequence()).select(*EVENT_ID, *DAY_COLUMNS)
        )

    def note_horizon(self, cutoff_date: date) -> None:
        """Record that the history before ``cutoff_date`` is about to be compacted."""
        rebuildable_from = max(
            self.first_rebuildable_date(), cutoff_date - timedelta(days=1)
        )
        self._note(rebuildable_from=rebuildable_from.isoformat())

    def first_rebuildable_date(self) -> date:
        """Return the earliest date whose snapshot can still be rebuilt from the log."""
        return date.fromisoformat(
            self._pending().get("rebuildable_from", date.min.isoformat())
        )

    def lacking(
        self,
        events_df: DataFrame,
        dates: Sequence[date],
        files_df: DataFrame | None = None,
    ) -> DataFrame:
        """Return the events for the given dates that are neither in the log nor deleted from it.

        Logged rows from the same source files are counted first to choose a join strategy. Usually
        there are none and the anti join is skipped. A small set is broadcast. A large set is
        deduplicated and shuffled, so a heavily duplicated record does not cause skew.

        Args:
            files_df: The events' ``cdc_filename`` values, if known without scanning the events.
        """
        logs = [
            table for table in (self, self._removed()) if any(table._folders(dates))
        ]
        if not logs:
            return events_df
        logged_df = union_by_name(
            t.read_system_columns(dates).select(*EVENT_ID) for t in logs
        )
        files_df = (
            events_df.select(FILENAME).distinct() if files_df is None else files_df
        )
        file_counts_df = (
            logged_df.groupBy(FILENAME).count().join(files_df, FILENAME, "left_semi")
        )
        id_bytes = octet_length(FILENAME) + _FIXED_BYTES_PER_ID
        estimated_bytes = file_counts_df.agg(F.sum(col("count") * id_bytes)).first()[0]
        if not estimated_bytes:
            return events_df
        if estimated_bytes <= skew.MAX_BROADCAST_BYTES:
            existing_df = broadcast(
                logged_df.join(broadcast(file_counts_df), FILENAME, "left_semi")
            )
            new_df = events_df.join(existing_df, list(EVENT_ID), "left_anti")
        else:
            existing_df = logged_df.distinct().hint("merge")
            new_df = self._gathered(
                events_df.join(existing_df, list(EVENT_ID), "left_anti")
            )
        return new_df.select(*events_df.columns)

    def reader_lock(self) -> AbstractContextManager:
        """Return a lock that keeps files in place during a long read, without blocking appends."""
        return table_lock(self.location, "readers")

    @contextmanager
    def exclusive_lock(self) -> Iterator[None]:
        """Hold both the reader and writer locks."""
        with self.reader_lock(), self.lock():
            yield

    def read_between_appends(self, dates: Iterable[date] | None = None) -> DataFrame:
        """Like :meth:`read`, but guarantee that the result contains no partial append."""
        with self.lock():
            self.require_whole()
            return self.read(dates)

    def require_whole(self) -> None:
        """Raise if the log may contain a partial append. The caller must hold the lock."""
        if self.unfinished_appends():
            raise IncompleteIngestError(
                f"run the ingest again to complete {self.location}; if the files of the failed "
                "ingest were withdrawn, strike the append from _pending.json there"
            )

    def stream(
        self, schema: str | None = None, bytes_per_batch: int | None = None
    ) -> DataFrame:
        """Read the log as a file stream, using the given schema or else the current one."""
        self.location.make_folder()
        reader = self.spark.readStream.schema(schema or self.read().schema)
        if bytes_per_batch:
            reader = reader.option("maxBytesPerTrigger", bytes_per_batch)
        return reader.parquet(self.location.escaped, pathGlobFilter="*.parquet")

    def _removed(self) -> "EventLog":
        return EventLog(self.location / "_removed")
