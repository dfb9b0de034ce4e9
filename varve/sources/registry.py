"""The key registry: a manually maintained CSV file with one row per key column of each table."""

from os import PathLike

from pyspark.sql import DataFrame, SparkSession

from varve.operators.frames import align_columns
from varve.sources.storage import Location

REGISTRY_COLUMNS = ("table_name", "column_name", "db_name", "schema_name")

_CSV_OPTIONS = {"header": True, "quote": '"', "escape": '"'}


def read_registry(spark: SparkSession, path: str | PathLike) -> DataFrame:
    """Read the registry as string columns, regardless of header case and column order.

    ``TABLE_NAME`` and ``COLUMN_NAME`` are required. ``DB_NAME`` and ``SCHEMA_NAME`` are optional
    and scope a row to one database or schema. A blank field is null; ``""`` is an empty string.
    """
    df = spark.read.csv(
        Location(spark, path).escaped, multiLine=True, nullValue="\0", **_CSV_OPTIONS
    )
    df = df.toDF(*(name.lower() for name in df.columns))
    if not {"table_name", "column_name"} <= set(df.columns):
        raise ValueError(f"the header of {path} lacks TABLE_NAME or COLUMN_NAME")
    return align_columns(df, REGISTRY_COLUMNS)


def write_registry(registry: DataFrame, path: str | PathLike) -> None:
    """Write a registry to a new directory so that it round-trips through :func:`read_registry`."""
    registry.write.csv(
        str(path),
        ignoreLeadingWhiteSpace=False,
        ignoreTrailingWhiteSpace=False,
        **_CSV_OPTIONS,
    )
