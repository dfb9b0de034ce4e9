"""DataFrame helpers shared across operators."""

from collections import Counter
from collections.abc import Callable, Iterable, Mapping, Sequence
from datetime import date
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql.functions import (
    coalesce,
    col,
    date_sub,
    explode,
    lead,
    lit,
    sequence,
    struct,
    when,
)
from pyspark.sql.types import StructType

Logs = Mapping[str, DataFrame]

_KEY = "_cdc_key"


def create_empty_df(spark: SparkSession, schema: StructType) -> DataFrame:
    """Create an empty DataFrame that the optimizer recognizes as empty."""
    return (
        spark.range(1)
        .select(lit(None).cast(schema).alias("row"))
        .select("row.*")
        .limit(0)
    )


def listed(spark: SparkSession, column: str, values: Sequence[str]) -> DataFrame:
    """Create a one-column DataFrame from a few strings, so reports cover them even without data."""
    return spark.tvf.explode(lit(list(values)).cast("array<string>")).toDF(column)


def collect_distinct_values(df: DataFrame, column: Column | str) -> list:
    """Collect sorted distinct values of a low-cardinality column (e.g. a date) for job planning."""
    return sorted(value for (value,) in df.select(column).distinct().collect())


def collect_value_counts(df: DataFrame, column: Column | str) -> Counter:
    """Like :func:`collect_distinct_values`, but return the row count for each value."""
    return Counter(dict(df.groupBy(column).count().collect()))


def align_columns(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Select exactly the given columns, adding missing ones as null string columns."""
    return add_missing_columns(df, columns).select(*columns)


def add_missing_columns(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Add a null string column for each name in ``columns`` that is missing from ``df``."""
    missing = [name for name in columns if name not in df.columns]
    return (
        df.withColumns(dict.fromkeys(missing, lit(None).cast("string")))
        if missing
        else df
    )


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with nulls."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def union_logs(logs: Logs, transform: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """Transform logs to a common schema and union them, tagging rows with their ``table_path``."""
    return union_by_name(
        transform(log).select(lit(table_path).alias("table_path"), "*")
        for table_path, log in logs.items()
    )


def null_safe_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str
) -> DataFrame:
    """Equi-join on ``keys`` with nulls treated as equal, matching how table keys are compared."""
    left, right = (df.withColumn(_KEY, struct(*keys)) for df in (left, right))
    return left.join(right.drop(*keys), _KEY, how).drop(_KEY)


def fill_missing_dates(
    counts: DataFrame,
    group_cols: Sequence[str],
    date_col: str,
    end_date: date | None = None,
) -> DataFrame:
    """Add a row of zeros for each date missing from a group's daily counts.

    Each group's date range runs from its first date to its last, or through ``end_date`` if given.
    The input has one row per group and date, so the range bounds the size of each window partition.
    """
    range_end = col(date_col) if end_date is None else lit(end_date)
    next_date = lead(date_col).over(Window.partitionBy(*group_cols).orderBy(date_col))
    date_ranges = counts.filter(col(date_col) <= range_end).withColumn(
        "_cdc_until", coalesce(date_sub(next_date, 1), range_end)
    )
    exploded = date_ranges.withColumn(
        "_cdc_day", explode(sequence(date_col, "_cdc_until"))
    )
    is_observed = col("_cdc_day") == col(date_col)
    measure_cols = [
        name for name in counts.columns if name not in (*group_cols, date_col)
    ]
    return exploded.select(
        *group_cols,
        col("_cdc_day").alias(date_col),
        *(
            when(is_observed, col(name)).otherwise(0).alias(name)
            for name in measure_cols
        ),
    )
