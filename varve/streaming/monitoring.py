"""Replication monitoring based on streaming hourly row counts for each CDC log."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import desc
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from varve.operators.activity import (
    HOURLY_SCHEMA,
    aggregate_hourly_activity,
    sessionize_activity,
)
from varve.operators.frames import Logs
from varve.sources.storage import Location
from varve.sources.versioned import UpsertTable
from varve.streaming.runner import StreamRun


class ReplicationMonitor:
    """Maintains a table with one row per log and hour, used to detect replication outages.

    The aggregation keeps one entry per log and hour in Spark's state store, so state stays small
    without a watermark. Counts only increase, so the highest stored count is the latest.
    """

    def __init__(self, location: Location):
        keys = ["table_path", "hour_start"]
        schema = StructType.fromDDL(HOURLY_SCHEMA)
        self.stored = UpsertTable(location, keys, [desc("row_count")], schema)

    def follow(self, log_streams: Logs, run_config: StreamRun) -> StreamingQuery:
        """Aggregate the log streams by hour, upserting updated counts after each micro-batch."""
        hourly_df = aggregate_hourly_activity(log_streams)
        return run_config.follow(
            hourly_df, lambda batch_df: self.stored.upsert(batch_df, one_per_key=True)
        )

    def hours(self) -> DataFrame:
        """Return counts by operation type and the first and last event times per log and hour."""
        return self.stored.read()

    def stretches(self, outage_minutes: int = 60) -> DataFrame:
        """Return each log's continuous replication sessions. A late row may merge two sessions."""
        return sessionize_activity(self.hours(), outage_minutes)
