"""Publish each daily snapshot as soon as the stream's event time has passed that day."""

import math
from collections import Counter
from collections.abc import Sequence
from contextlib import suppress
from datetime import date, timedelta
from itertools import accumulate

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, lit

from varve.functions.events import (
    EVENT_ID,
    FILENAME,
    event_date,
    event_time,
    has_sequence,
)
from varve.operators.frames import union_by_name, collect_value_counts
from varve.operators.newest import deduplicate_events
from varve.operators.skew import repartition_by_keys, estimate_task_count
from varve.plans.snapshot import backfill
from varve.sources.event_log import EventLog
from varve.sources.snapshot_store import SnapshotStore


class DailySnapshotFinalizer:
    """Closes a day once a quorum of files confirms that event time is ``grace`` past its end.

    Published snapshots are immutable. Late events for a closed day are routed to the corrections
    log instead, so every event ends up in exactly one of the two logs.

    Args:
        accepted: Log of on-time events, from which the snapshots are built.
        corrections: Log of late events, excluded from snapshots until the table is rebuilt.
        grace: Allowed lateness. Must cover typical file delivery delay and source clock skew.
        quorum, quorum_share: Minimum count and fraction of newly arrived files that must have a
            timestamp at or after a given time for the stream to advance to it. This stops a few
            files future-dated by a faulty clock from closing a day, whether they arrive live or
            in a replayed backlog.
    """

    def __init__(
        self,
        accepted: EventLog,
        corrections: EventLog,
        store: SnapshotStore,
        keys: Sequence[str],
        grace: timedelta = timedelta(hours=1),
        quorum: int = 3,
        quorum_share: float = 0.125,
    ):
        self.accepted = accepted
        self.corrections = corrections
        self.store = store
        self.keys = keys
        self.grace = grace
        self.quorum = quorum
        self.quorum_share = quorum_share

    def apply(self, batch_df: DataFrame) -> None:
        """Route a batch of events and publish snapshots for the days it closes. Safe to replay."""
        events = batch_df.filter(has_sequence())
        if counts_by_day := collect_value_counts(events, event_date()):
            closed_through = self.closed_through()
            self._route(events, counts_by_day, closed_through)
            if (quorum_day := self._day_reached(events)) > closed_through + timedelta(
                days=1
            ):
                backfill(
                    self.accepted, self.store, self.keys, quorum_day - timedelta(days=1)
                )

    def summary(self) -> DataFrame:
        """Return each day's closed status, snapshot row count and on-time and late event counts."""
        tables = {
            "snapshot_rows": self.store,
            "accepted_events": self.accepted,
            "straggler_events": self.corrections,
        }
        combined_df = union_by_name(
            table.read_system_columns().select(
                table.row_date().alias("day"), lit(1).alias(name)
            )
            for name, table in tables.items()
        )
        return combined_df.groupBy("day").agg(
            (col("day") <= str(self.closed_through())).alias("is_closed"),
            *(count(name).alias(name) for name in tables),
        )

    def closed_through(self) -> date:
        """Return the latest day with a published snapshot."""
        return max(self.store.complete_dates(), default=date.min)

    def _day_reached(self, events: DataFrame) -> date:
        """Return the latest day reached by a quorum of files, after subtracting ``grace``.

        If there are too few files, save them as pending for the next batch and return ``date.min``.
        """
        state_file = self.accepted.location / "_waiting-files.json"
        pending_files = {}
        with suppress(ValueError):
            pending_files = state_file.read_json()
        day = (event_time() - self.grace).cast("date").cast("string").alias("day")
        files = (
            events.select(FILENAME, day)
            .distinct()
            .filter(~col(FILENAME).isin(*pending_files))
        )
        file_counts = Counter(pending_files.values()) + Counter(
            dict(files.groupBy("day").count().collect())
        )
        if file_counts.total() < self.quorum:
            state_file.write_json(pending_files | dict(files.collect()))
            return date.min
        state_file.write_json({})
        min_files = max(self.quorum, math.ceil(self.quorum_share * file_counts.total()))
        days = sorted(file_counts, reverse=True)
        cumulative_counts = accumulate(file_counts[day] for day in days)
        return next(
            date.fromisoformat(day)
            for day, n in zip(days, cumulative_counts)
            if n >= min_files
        )

    def _route(
        self, events: DataFrame, counts_by_day: Counter[date], closed_through: date
    ) -> None:
        days = sorted(counts_by_day)
        deduped_df = deduplicate_events(
            repartition_by_keys(
                events, EVENT_ID, estimate_task_count(counts_by_day.total())
            )
        )
        with self.accepted.lock(), self.corrections.lock():
            new_events = self.accepted.lacking(
                deduped_df, days, events.select(FILENAME).distinct()
            )
            is_late = event_date() <= str(closed_through)
            if min(days) <= closed_through:
                late_files = events.filter(is_late).select(FILENAME).distinct()
                self.corrections.append(
                    self.corrections.lacking(
                        new_events.filter(is_late), days, late_files
                    )
                )
            if max(days) > closed_through:
                self.accepted.append(new_events.filter(~is_late))
