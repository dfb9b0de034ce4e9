"""Per-table snapshot storage, with one full snapshot per date."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, explode, lit

from varve.functions.events import SNAPSHOT, SNAPSHOT_DATE, SNAPSHOT_SCHEMA, has_op
from varve.sources.dated_table import DatePartitionedTable


class SnapshotStore(DatePartitionedTable):
    """Parquet partitioned by ``cdc_snapshot_date``, with each file sorted by key."""

    partition_columns = (SNAPSHOT_DATE,)
    system_schema = SNAPSHOT_SCHEMA
    _folder_format = "cdc_snapshot_date={0}"
    _folder_pattern = r"cdc_snapshot_date=([0-9]{4})-([0-9]{2})-([0-9]{2})"
    _month_glob_format = "cdc_snapshot_date={0.year:04}-{0.month:02}-*"

    @staticmethod
    def row_date() -> Column:
        """Return the partition date, which is the snapshot date of the run that wrote the row."""
        return col(SNAPSHOT_DATE)

    def complete_dates(self) -> list[date]:
        """Return the stored dates, excluding those whose last write was interrupted."""
        incomplete_dates = self._unfinished()
        return [day for day in self.dates() if day not in incomplete_dates]

    def attempted_dates(self) -> list[date]:
        """Return the stored dates, plus any that an interrupted write left without files."""
        return sorted({*self.dates(), *self._unfinished()})

    def state_on(self, snapshot_date: date) -> DataFrame:
        """Return the snapshot rows (op S) for this exact date; empty if missing or incomplete."""
        return self.read({snapshot_date} - self._unfinished()).filter(has_op(SNAPSHOT))

    def write(self, df: DataFrame, snapshot_date: date, keys: Sequence[str]) -> None:
        """Write ``df`` as the snapshot for one date, overwriting that partition."""
        # A plain literal would be optimized out of the sort. The writer would then sort by date
        # alone, replacing the sort by key.
        snapshot_df = df.withColumn(SNAPSHOT_DATE, explode(lit([snapshot_date])))
        self.write_dates(snapshot_df, [snapshot_date], keys)

    def write_dates(
        self, df: DataFrame, dates: Sequence[date], keys: Sequence[str]
    ) -> None:
        """Like :meth:`write`, for rows that have a snapshot date. Other dates are unchanged."""
        self._note(dates=sorted(map(str, self._unfinished() | set(dates))))
        self._overwrite(df, dates, [name for name in keys if name in df.columns])
        self._note(dates=sorted(map(str, self._unfinished() - set(dates))))

    def _unfinished(self) -> set[date]:
        return set(map(date.fromisoformat, self._pending().get("dates", ())))
