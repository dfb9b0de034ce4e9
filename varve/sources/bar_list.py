"""Blocklist of values that must never re-enter a zone, such as an erased customer's identifiers."""

from collections.abc import Iterator

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    broadcast,
    col,
    isnotnull,
    isnull,
    lit,
    sha2,
    when,
    xxhash64,
)

from varve.operators import skew
from varve.operators.frames import null_safe_join
from varve.sources.storage import Location

BLOCKED_COLUMN = "_cdc_barred"

# The blocklist is rebroadcast on every pass over every table, so only small ones use full digests.
MAX_FULL_DIGESTS = 10_000

_BYTES_PER_HASH = 64
_DIGEST, _LISTED = "_cdc_digest", "_cdc_listed"
_HASH, _CLEARED = "_cdc_hash", "_cdc_cleared"


class Blocklist:
    """Blocked values by column name, applied to every table that has a column of that name.

    Only SHA-256 digests are stored, so erased values are not kept in plaintext. Each addition is
    written to its own directory and committed by a small JSON file that names its column.
    """

    def __init__(self, location: Location):
        self.location = location

    def add(self, values_df: DataFrame) -> None:
        """Add the values of a single-column DataFrame to the blocklist, ignoring nulls."""
        (column,) = values_df.columns
        values_dir = self.location.fresh_child("values")
        values_df.dropna().select(
            _digest(column).alias(_DIGEST)
        ).distinct().write.parquet(values_dir.path)
        self.location.publish_json(f"{values_dir.name}.json", {"column": column})

    def mark(self, df: DataFrame) -> DataFrame:
        """Add a boolean ``BLOCKED_COLUMN`` that flags rows containing a blocked value."""
        flagged_df = df.withColumn(BLOCKED_COLUMN, lit(False))
        for column, digests_df in self._lists(df.columns):
            joined_df = _join_digests(flagged_df, column, digests_df)
            flagged_df = joined_df.withColumn(
                BLOCKED_COLUMN, col(BLOCKED_COLUMN) | isnotnull(_LISTED)
            ).drop(_LISTED)
        return flagged_df

    def matching(self, df: DataFrame) -> DataFrame:
        """Return the rows that contain a blocked value."""
        return self.mark(df).filter(BLOCKED_COLUMN).drop(BLOCKED_COLUMN)

    def admit(self, df: DataFrame) -> DataFrame:
        """Filter out the rows that contain a blocked value."""
        for column, digests_df in self._lists(df.columns):
            df = (
                _join_digests(df, column, digests_df)
                .filter(isnull(_LISTED))
                .drop(_LISTED)
            )
        return df

    def _lists(self, columns: list[str]) -> Iterator[tuple[str, DataFrame]]:
        paths_by_column = {}
        for name in self.location.glob("values-*.json"):
            if (column := (self.location / name).read_json()["column"]) in columns:
                values_dir = self.location / name.removesuffix(".json")
                paths_by_column.setdefault(column, []).append(values_dir.escaped)
        for column, paths in sorted(paths_by_column.items()):
            reader = self.location.spark.read.schema(f"{_DIGEST} string")
            yield column, reader.parquet(*paths).distinct()


def _digest(column: str) -> Column:
    return sha2(col(column).cast("string"), 256)


def _short_hash() -> Column:
    return xxhash64(_DIGEST)


def _join_digests(df: DataFrame, column: str, digests_df: DataFrame) -> DataFrame:
    """Add a ``_LISTED`` column that is true if the value's digest is blocked and null otherwise."""
    df = df.withColumn(_DIGEST, _digest(column))
    blocklist_df = digests_df.withColumn(_LISTED, lit(True))
    digest_count = digests_df.count()
    if digest_count * _BYTES_PER_HASH > skew.MAX_BROADCAST_BYTES:
        joined_df = skew.lookup_join(df, blocklist_df, [_DIGEST], "left")
    elif digest_count > MAX_FULL_DIGESTS:
        joined_df = _join_digests_by_hash(df, blocklist_df)
    else:
        joined_df = null_safe_join(df, broadcast(blocklist_df), [_DIGEST], "left")
    return joined_df.drop(_DIGEST)


def _join_digests_by_hash(df: DataFrame, blocklist_df: DataFrame) -> DataFrame:
    """Broadcast join on a 64-bit hash of each digest, then unflag any hash collisions.

    The collision check shuffles only the distinct matching digests, not the input rows.
    """
    df = df.withColumn(_HASH, _short_hash())
    hashes_df = blocklist_df.select(_short_hash().alias(_HASH), _LISTED).distinct()
    joined_df = df.join(broadcast(hashes_df), _HASH, "left").drop(_HASH)
    candidates_df = joined_df.filter(isnotnull(_LISTED)).select(_DIGEST).distinct()
    # The optimizer would push an anti join below the broadcast join and shuffle every row's digest.
    checked_df = candidates_df.join(blocklist_df.hint("merge"), _DIGEST, "left")
    collisions_df = checked_df.filter(isnull(_LISTED)).select(
        _DIGEST, lit(True).alias(_CLEARED)
    )
    flagged_df = null_safe_join(joined_df, broadcast(collisions_df), [_DIGEST], "left")
    return flagged_df.withColumn(_LISTED, when(isnull(_CLEARED), col(_LISTED))).drop(
        _CLEARED
    )
