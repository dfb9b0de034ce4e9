"""Versioned tables with atomic commits, for results that are updated in place.

New rows are written to a new Parquet directory (a layer), which becomes part of the table once a
small numbered commit file references it. Readers see the old version or the new one, never a mix.
"""

import time
from bisect import bisect_left
from collections.abc import Sequence
from dataclasses import dataclass, field
from itertools import count

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import isnull, lit, pmod, xxhash64
from pyspark.sql.types import StructType

from varve.operators.frames import collect_distinct_values, create_empty_df
from varve.operators.newest import get_first_row_per_key
from varve.operators.skew import lookup_join
from varve.sources.storage import Location, OwnLocation

MAX_LAYERS = 16
BUCKETS = 16

# Retention period: how long a version stays readable after a newer one is committed.
KEEP_SUPERSEDED_SECONDS = 24 * 3600.0

_BUCKET, _TOUCHED = "_cdc_bucket", "_cdc_touched"


@dataclass(frozen=True)
class TableVersion:
    """A committed table version. Version 0 means the table does not exist yet."""

    number: int
    layers: Sequence[str]
    schema: StructType
    note: dict = field(default_factory=dict)


class VersionedTable:
    """A single-writer table that is overwritten atomically.

    Before the first commit, reads return an empty DataFrame with ``initial_schema``.
    """

    def __init__(self, location: Location, initial_schema: StructType | None = None):
        self.location = location
        self.initial_schema = initial_schema or StructType()
        self._commits = location / "_commits"
        self._own_layers: list[OwnLocation] = []
        self._superseded_at: dict[str, float] = {}

    def latest(self) -> TableVersion:
        """Return the latest version, found by binary search as version numbers are contiguous."""

        def is_uncommitted(number: int) -> bool:
            return not (self._commits / f"{number}.json").exists()

        upper_bound = next(filter(is_uncommitted, (2**power for power in count())))
        number = bisect_left(range(1, upper_bound), True, key=is_uncommitted)
        if not number:
            return TableVersion(0, (), self.initial_schema)
        commit = (self._commits / f"{number}.json").read_json()
        return TableVersion(
            **commit | {"schema": StructType.fromJson(commit["schema"])}
        )

    def read(self) -> DataFrame:
        """Read the latest version. The result is unaffected by later commits."""
        version = self.latest()
        return self._scan(version.layers, version.schema)

    def replace(self, rows: DataFrame, **note) -> DataFrame:
        """Overwrite the table, saving ``note`` as commit metadata, and return the stored rows."""
        version = TableVersion(
            self.latest().number + 1, [self._write_layer(rows)], rows.schema, note
        )
        self._commit(version)
        return self._scan(version.layers, version.schema)

    def superseded_folders(self) -> list[str]:
        """List layer directories unreferenced by the latest version, as candidates for cleanup.

        A long-running writer deletes its own layers once they have been superseded for a day.
        """
        active = self.latest().layers
        return [
            f"{self.location}/{n}"
            for n in self.location.glob("layer-*")
            if n not in active
        ]

    def _scan(self, layers: Sequence[str], schema: StructType) -> DataFrame:
        spark = self.location.spark
        if not layers:
            return create_empty_df(spark, schema)
        paths = ((self.location / name).escaped for name in layers)
        return spark.read.schema(schema).parquet(*paths, recursiveFileLookup=True)

    def _write_layer(self, rows: DataFrame, *partition_columns: str) -> str:
        layer = self.location.fresh_child("layer")
        rows.write.partitionBy(list(partition_columns)).parquet(layer.path)
        self._own_layers.append(layer)
        return layer.name

    def _commit(self, version: TableVersion) -> None:
        content = vars(version) | {"schema": version.schema.jsonValue()}
        self._commits.publish_json(f"{version.number}.json", content)
        self._remove_own_leftovers(version)

    def _remove_own_leftovers(self, latest: TableVersion) -> None:
        now = time.monotonic()
        for layer in [
            layer for layer in self._own_layers if layer.name not in latest.layers
        ]:
            if (
                now - self._superseded_at.setdefault(layer.name, now)
                >= KEEP_SUPERSEDED_SECONDS
            ):
                layer.remove()
                self._own_layers.remove(layer)
                del self._superseded_at[layer.name]


class UpsertTable(VersionedTable):
    """A merge-on-read table with one row per key, where upsert cost scales with the batch size.

    Each upsert adds a layer, and reads select the first row per key in ``preference`` order. The
    ranking depends on row values rather than arrival order, so upserts are idempotent and may be
    applied out of order. Layers are compacted when their count reaches ``max_layers``.

    Each layer is hash-partitioned into ``buckets`` by the keys, or by ``bucket_by`` if given.
    Use about one bucket per GB, and keep the count fixed for the life of the table.
    """

    def __init__(
        self,
        location: Location,
        keys: Sequence[str],
        preference: Sequence[Column],
        initial_schema: StructType | None = None,
        bucket_by: Sequence[str] = (),
        buckets: int = BUCKETS,
        max_layers: int = MAX_LAYERS,
    ):
        super().__init__(location, initial_schema)
        self.keys = list(keys)
        self.preference = preference
        self.max_layers = max_layers
        self._bucket = pmod(xxhash64(*bucket_by or keys), buckets)

    def read(self) -> DataFrame:
        """Return the top-ranked row per key. Base-layer keys with no updates skip the ranking."""
        version = self.latest()
        base_df = self._scan(version.layers[:1], version.schema)
        updates_df = self._scan(version.layers[1:], version.schema)
        if len(version.layers) < 2:
            return base_df
        updated_keys = updates_df.select(
            *self.keys, lit(True).alias(_TOUCHED)
        ).distinct()
        flagged_df = lookup_join(base_df, updated_keys, self.keys, "left")
        unchanged_df = flagged_df.filter(isnull(_TOUCHED)).drop(_TOUCHED)
        matched_df = flagged_df.filter(_TOUCHED).drop(_TOUCHED)
        return unchanged_df.unionByName(
            self._preferred(matched_df.unionByName(updates_df))
        )

    def read_copies(self, near: DataFrame) -> DataFrame:
        """Read only the buckets that the rows of ``near`` hash to, including superseded rows."""
        version = self.latest()
        partitions = {
            f"{_BUCKET}={bucket}"
            for bucket in collect_distinct_values(near, self._bucket)
        }
        paths = (
            p
            for name in version.layers
            for p in self.location.glob(f"{name}/{_BUCKET}=*")
        )
        return self._scan(
            [p for p in paths if p.rpartition("/")[2] in partitions], version.schema
        )

    def upsert(self, rows: DataFrame, one_per_key: bool = False) -> None:
        """Upsert rows, replacing stored rows that rank lower. New columns extend the schema.

        Set ``one_per_key`` to skip deduplication when the input is already unique by key.
        """
        version = self.latest()
        missing_fields = [
            column for column in version.schema if column.name not in rows.columns
        ]
        schema = StructType([*rows.schema, *missing_fields])
        retained_layers = self._layers_to_keep(version.layers)
        if layers_to_compact := version.layers[len(retained_layers) :]:
            rows = self._scan(layers_to_compact, schema).unionByName(
                rows, allowMissingColumns=True
            )
        rows = rows if one_per_key and not layers_to_compact else self._preferred(rows)
        bucketed_df = rows.withColumn(_BUCKET, self._bucket).hint("rebalance", _BUCKET)
        layer = self._write_layer(bucketed_df, _BUCKET)
        self._commit(
            TableVersion(version.number + 1, [*retained_layers, layer], schema)
        )

    def _layers_to_keep(self, layers: Sequence[str]) -> Sequence[str]:
        """Return the layers to exclude from compaction.

        Compaction skips the oldest layers while each is larger than all newer layers combined.
        """
        if len(layers) < self.max_layers:
            return layers
        sizes = [(self.location / name).size_bytes() for name in layers]
        cutoff = 0
        while cutoff < self.max_layers // 2 and sizes[cutoff] > sum(
            sizes[cutoff + 1 :]
        ):
            cutoff += 1
        return layers[:cutoff]

    def _preferred(self, rows: DataFrame) -> DataFrame:
        return get_first_row_per_key(rows, self.keys, self.preference)
