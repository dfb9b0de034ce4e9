"""Streaming deduplication for exactly-once event output."""

from pyspark.sql import DataFrame

from varve.functions.events import EVENT_ID, FILENAME, event_date, has_sequence
from varve.operators.frames import align_columns, collect_value_counts
from varve.operators.newest import deduplicate_events
from varve.operators.skew import repartition_by_keys, estimate_task_count
from varve.sources.event_log import EventLog


class DeduplicatedLog:
    """Appends each record once and routes rows without a sequence to a separate log.

    Batches are deduplicated against the log itself. A duplicate has the same event date as its
    original, so only the batch's dates are checked. This detects duplicates however late they
    arrive, without accumulating streaming state.
    """

    def __init__(self, log: EventLog, unsequenced: EventLog):
        self.log = log
        self.unsequenced = unsequenced

    def apply(self, batch_df: DataFrame) -> None:
        """Append the new rows in a batch. Idempotent for both logs."""
        counts_by_day = collect_value_counts(batch_df, event_date())
        days = sorted(counts_by_day)
        deduped_df = deduplicate_events(
            repartition_by_keys(
                batch_df, EVENT_ID, estimate_task_count(counts_by_day.total())
            )
        )
        with self.log.lock():
            self.log.append(
                self.log.lacking(deduped_df, days, batch_df.select(FILENAME).distinct())
            )
        with self.unsequenced.lock():
            existing_df = align_columns(self.unsequenced.read(days), batch_df.columns)
            self.unsequenced.append(
                batch_df.filter(~has_sequence()).distinct().subtract(existing_df)
            )
