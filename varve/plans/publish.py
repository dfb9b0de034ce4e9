"""Jobs that publish tables for downstream consumers outside the lake's three zones."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, explode, lit, map_keys

from varve.functions.events import OP, SNAPSHOT
from varve.operators.compare import INSERTED, KEPT, UPDATED, classify_merge_actions
from varve.operators.frames import Logs
from varve.operators.profiling import Conversions, cast_columns
from varve.operators.sketches import sample_by_key
from varve.plans.parallel import for_each_table
from varve.sources.scratch import materialize
from varve.sources.versioned import VersionedTable
from varve.sources.zones import LogZone


def merge_changes(
    table: VersionedTable, changes: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Atomically apply upserts and deletes to a current-state table. Returns each key's action."""
    actions = materialize(classify_merge_actions(table.read(), changes, keys))
    is_retained = col("merge_action").isin(KEPT, UPDATED, INSERTED)
    table.replace(
        actions.filter(is_retained).drop("merge_action").withColumn(OP, lit(SNAPSHOT))
    )
    return actions


def publish_typed(
    df: DataFrame,
    keys: Sequence[str],
    conversions: Conversions,
    table: VersionedTable,
    quarantine: VersionedTable,
) -> None:
    """Cast string columns to their target types, write the result and quarantine failed casts.

    Each typed row lists its failed casts in ``bad_columns`` and keeps their raw values in
    ``rejected``. The quarantine table holds the key, ``column_name`` and ``original_text`` of each
    failure, and is built by reading only the key and ``rejected`` columns of the written table.
    """
    typed_df = cast_columns(df, conversions).withColumn(
        "bad_columns", map_keys("rejected")
    )
    rejected_values = explode("rejected").alias("column_name", "original_text")
    quarantine.replace(table.replace(typed_df).select(*keys, rejected_values))


def publish_sample(
    logs: Logs, target: LogZone, keys: Sequence[str], fraction: float, seed: int = 0
) -> None:
    """Sample keys consistently across the logs and write their full history to an empty zone."""

    def write_sample(table_path: str) -> None:
        log = target.table(table_path)
        with log.lock():
            if log.has_data():
                raise FileExistsError(f"{log.location} already holds a log")
            log.append(sample_by_key(logs[table_path], keys, fraction, seed))

    for_each_table(target.spark, logs, write_sample).or_raise()
