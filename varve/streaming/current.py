"""Current-state tables and their aggregates, maintained incrementally from batches of events."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, inline, lit, zeroifnull
from pyspark.sql.types import StructType

from varve.functions.events import LOG_SCHEMA, is_live, has_sequence
from varve.operators.frames import add_missing_columns
from varve.operators.newest import is_newer, latest_first_order, align_latest_events
from varve.operators.skew import lookup_join
from varve.operators.snapshots import to_snapshot_rows
from varve.sources.storage import Location
from varve.sources.versioned import BUCKETS, UpsertTable, VersionedTable

_SIGN_COLUMN = "_cdc_sign"


class CurrentStateTable:
    """Stores the latest row for each key.

    Deleted keys are retained as tombstones, hidden from readers, so a late-arriving older event
    cannot reinsert them.
    """

    def __init__(self, location: Location, keys: Sequence[str], buckets: int = BUCKETS):
        self.keys = keys
        schema = StructType.fromDDL(LOG_SCHEMA)
        self.stored = UpsertTable(
            location, keys, latest_first_order(), schema, buckets=buckets
        )

    def apply(self, events: DataFrame) -> None:
        """Idempotently apply a batch of events as upserts and deletes."""
        self.stored.upsert(
            add_missing_columns(events, self.keys).filter(has_sequence())
        )

    def read(self) -> DataFrame:
        """Return the non-deleted rows, labelled as snapshot rows."""
        return to_snapshot_rows(self.stored.read())


class CurrentTotals:
    """Maintains per-group ``row_count`` and sums over a table's current rows.

    Each batch retracts the previous contributions of its keys and adds the new ones, so only the
    affected keys are aggregated.

    Args:
        groups: String columns to group by.
        sums: Integer columns to sum. Nulls count as zero.
    """

    def __init__(
        self,
        location: Location,
        keys: Sequence[str],
        groups: Sequence[str],
        sums: Sequence[str],
        buckets: int = BUCKETS,
    ):
        self.keys = keys
        self.groups = groups
        self.sums = ["row_count", *sums]
        self.rows = CurrentStateTable(location / "rows", keys, buckets).stored
        columns = [f"{name} string" for name in groups] + [
            f"{name} bigint" for name in self.sums
        ]
        self.totals = VersionedTable(
            location / "totals", StructType.fromDDL(", ".join(columns))
        )

    def apply(self, events: DataFrame) -> None:
        """Idempotently update the totals from a batch of events."""
        version = self.rows.latest().number
        previous_df = self.rows.read_copies(near=events)
        self.rows.upsert(events.filter(has_sequence()))
        if self.totals.latest().note.get("rows_version") == version:
            contributions = self.read().unionByName(
                self._terms(self._exchanged(previous_df, events))
            )
        else:
            # Recompute in full on the first batch, or after an interruption between the two commits.
            contributions = self._terms(
                self.rows.read().withColumn(_SIGN_COLUMN, lit(1))
            )
        totals = contributions.groupBy(*self.groups).agg(
            *(F.sum(name).alias(name) for name in self.sums)
        )
        self.totals.replace(
            totals.filter(col("row_count") > 0), rows_version=version + 1
        )

    def read(self) -> DataFrame:
        """Return the totals for non-empty groups."""
        return self.totals.read()

    def _exchanged(self, previous_df: DataFrame, events: DataFrame) -> DataFrame:
        """Return the superseded rows with sign -1 and their replacements with sign 1."""
        affected_df = lookup_join(
            previous_df, events.select(*self.keys).distinct(), self.keys, "left_semi"
        )
        aligned_df = align_latest_events(
            self.keys, events.columns, _cdc_old=affected_df, _cdc_new=events
        )
        old = col("_cdc_old").withField(_SIGN_COLUMN, lit(-1))
        new = col("_cdc_new").withField(_SIGN_COLUMN, lit(1))
        return aligned_df.filter(is_newer("_cdc_new", "_cdc_old")).select(
            inline(array(old, new))
        )

    def _terms(self, df: DataFrame) -> DataFrame:
        signed_cols = (
            (zeroifnull(name) * col(_SIGN_COLUMN)).alias(name) for name in self.sums
        )
        return (
            df.filter(is_live())
            .withColumn("row_count", lit(1))
            .select(*self.groups, *signed_cols)
        )
