"""Input split and shuffle partition sizing that limits per-task memory for event tables."""

from collections.abc import Sequence
from functools import lru_cache

from pyspark.sql import DataFrame, SparkSession

from varve.operators.frames import create_empty_df, union_by_name
from varve.operators.skew import get_shuffle_partitions, estimate_sort_task_count

# Spark sizes scan tasks by bytes on disk, where paths and padded sequences compress very well.
# A log is up to 40 times larger in memory, so sorting a default-sized split takes gigabytes.
SPLIT_BYTES = 8 * 1024 * 1024

_FILES_PER_SPLIT = 32
_SMALL_SPLIT_CONF = {
    "spark.sql.files.maxPartitionBytes": str(SPLIT_BYTES),
    "spark.sql.files.openCostInBytes": str(SPLIT_BYTES // _FILES_PER_SPLIT),
}


def read_events(spark: SparkSession, paths: Sequence[str], **options) -> DataFrame:
    """Read event log or snapshot Parquet files in splits of at most ``SPLIT_BYTES``.

    Split size is a session-level setting, so the files are opened in a cloned session. This leaves
    the caller's configuration unchanged for its other tables and threads.
    """
    reader = _clone_session(spark, _SMALL_SPLIT_CONF).read
    return _rebind_to_session(
        spark, reader.load(list(paths), format="parquet", **options)
    )


def with_sized_shuffle_partitions(
    df: DataFrame, *sources: DataFrame | None
) -> DataFrame:
    """Size a DataFrame's shuffle partitions by the row count of its sources, ahead of a write.

    AQE uses compressed sizes and never exceeds the session's partition count. An explicit
    repartition would send all rows of a hot key to one task, since it runs before the partial
    aggregation. The plan is therefore left unchanged and run in a cloned session.
    """
    spark = df.sparkSession
    combined_df = union_by_name(
        source.select() for source in sources if source is not None
    )
    num_partitions = estimate_sort_task_count(combined_df.count())
    if num_partitions <= min(
        get_shuffle_partitions(df), spark.sparkContext.defaultParallelism
    ):
        return df
    shuffle_conf = {
        "spark.sql.shuffle.partitions": str(num_partitions),
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    return _rebind_to_session(_clone_session(spark, shuffle_conf), df)


def _rebind_to_session(spark: SparkSession, df: DataFrame) -> DataFrame:
    # A union inherits the session of its left operand.
    return create_empty_df(spark, df.schema).union(df)


def _clone_session(spark: SparkSession, overrides: dict[str, str]) -> SparkSession:
    """Return a session with the same configuration, including credentials, plus ``overrides``."""
    return _session_with_conf(spark, frozenset((spark.conf.getAll | overrides).items()))


@lru_cache(maxsize=8)
def _session_with_conf(
    spark: SparkSession, settings: frozenset[tuple[str, str]]
) -> SparkSession:
    session = spark.newSession()
    for name, value in settings - frozenset(session.conf.getAll.items()):
        session.conf.set(name, value)
    return session
