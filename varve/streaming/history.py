"""An SCD Type 2 history table, updated incrementally from batches of CDC events."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import asc_nulls_last, col, isnull, lit
from pyspark.sql.types import StructType

from varve.functions.events import (
    EVENT_ID,
    LAST_MODIFIED,
    LOG_SCHEMA,
    alias_conflicting_columns,
    event_time,
    is_live,
    has_sequence,
    source_columns,
)
from varve.operators.frames import union_by_name, add_missing_columns
from varve.operators.skew import HotKeys, lookup_join
from varve.operators.timeline import NextValue, with_window_features
from varve.sources.scratch import materialize, workspace
from varve.sources.storage import Location
from varve.sources.versioned import BUCKETS, UpsertTable

_VALID_UNTIL_COLUMN = "_cdc_until"


class HistoryTable:
    """An SCD Type 2 table holding every version of each row with its validity interval.

    All events, including deletes, are stored with an end time: the time of the next event for the
    same key. A late-arriving event can only move that time earlier, so deduplicating each event's
    stored copies by earliest end time is correct regardless of batch order.
    """

    def __init__(self, location: Location, keys: Sequence[str], buckets: int = BUCKETS):
        self.keys = keys
        schema = StructType.fromDDL(
            f"{LOG_SCHEMA}, {_VALID_UNTIL_COLUMN} timestamp_ntz"
        )
        dedup_order = [asc_nulls_last(_VALID_UNTIL_COLUMN)]
        self.stored = UpsertTable(
            location, EVENT_ID, dedup_order, schema, keys, buckets
        )

    def apply(self, events_df: DataFrame) -> None:
        """Upsert a batch of events, shortening the validity intervals they fall within."""
        events_df = add_missing_columns(events_df, self.keys).filter(has_sequence())
        with workspace(events_df.sparkSession, "reopened") as scratch:
            if self.stored.latest().layers:
                events_df = union_by_name(
                    [events_df, materialize(self._reopened(events_df), scratch)]
                )
            hot_keys = HotKeys.find(events_df, self.keys)
            intervals_df = with_window_features(
                events_df,
                hot_keys,
                {_VALID_UNTIL_COLUMN: NextValue(event_time())},
                scratch=scratch,
            )
            self.stored.upsert(intervals_df, one_per_key=True)

    def read(self) -> DataFrame:
        """Return row versions with ``valid_from`` and ``valid_to``, excluding delete events.

        ``valid_to`` is null for current versions. A source column that conflicts with either name
        is prefixed with ``source-``.
        """
        versions_df = self.stored.read().filter(is_live())
        columns = alias_conflicting_columns(
            ["valid_from", "valid_to"],
            source_columns(versions_df, but=[_VALID_UNTIL_COLUMN]),
        )
        validity_columns = event_time().alias("valid_from"), col(
            _VALID_UNTIL_COLUMN
        ).alias("valid_to")
        return versions_df.select(*columns, *EVENT_ID, *validity_columns)

    def _reopened(self, events_df: DataFrame) -> DataFrame:
        """Return stored events that had not expired before their key's earliest incoming event.

        When changes arrive in order, these are only the last few events of each affected key, not
        its full history. Superseded copies are safe to include: they can only yield a later end time.
        """
        stored_df = add_missing_columns(
            self.stored.read_copies(near=events_df), self.keys
        )
        batch_start = lit(events_df.agg(F.min(LAST_MODIFIED)).first()[0]).cast(
            "timestamp_ntz"
        )
        stored_df = stored_df.filter(_is_valid_until(batch_start))
        min_event_times_df = events_df.groupBy(*self.keys).agg(
            F.min(event_time()).alias("_cdc_since")
        )
        affected_df = lookup_join(stored_df, min_event_times_df, self.keys, "inner")
        return affected_df.filter(_is_valid_until(col("_cdc_since"))).drop(
            _VALID_UNTIL_COLUMN, "_cdc_since"
        )


def _is_valid_until(timestamp: Column) -> Column:
    return isnull(_VALID_UNTIL_COLUMN) | (col(_VALID_UNTIL_COLUMN) >= timestamp)
