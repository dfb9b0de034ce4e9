"""Profiling for all-string tables: column statistics, candidate keys and type inference."""

from collections.abc import Callable, Mapping
from itertools import combinations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_contains,
    array_except,
    col,
    collect_list,
    concat,
    concat_ws,
    create_map,
    exists,
    flatten,
    format_string,
    grouping,
    isnull,
    length,
    lit,
    map_filter,
    regexp_extract,
    sequence,
    split,
    struct,
    transform,
    trim,
    when,
    zeroifnull,
)

from varve.functions.conversions import is_integer, to_date, to_timestamp
from varve.functions.events import INSERT, LOAD, OP, is_live, source_columns
from varve.operators.frames import Logs, listed, union_logs
from varve.operators.newest import deduplicate_rows

Conversions = Mapping[str, Callable[[Column], Column]]

_PLAIN_NUMBER = r"^-?(?:0|([1-9][0-9]*))(?:\.(?=[0-9])([0-9]*[1-9])?0*)?\z"

# Number of digits that each Spark numeric type is guaranteed to hold.
_INTEGER_DIGITS = {"tinyint": 2, "smallint": 4, "int": 9, "bigint": 18}
_MAX_DECIMAL_PRECISION = 38


def profile_columns(logs: Logs) -> DataFrame:
    """Compute counts, maximum length and most frequent value per source column over live rows.

    Aggregates by value first and then by column, so a column never has to fit in a single task.
    """
    value, count = col("value"), col("count")
    per_value = (
        union_logs(logs, _unpivot_to_cells)
        .groupBy("table_path", "column_name", "value")
        .agg(F.sum("count").alias("count"))
    )
    most_frequent = F.min(when(value.isNotNull(), struct(-count, value)))
    return per_value.groupBy("table_path", "column_name").agg(
        F.sum(count).alias("row_count"),
        F.sum(when(value.isNull(), count).otherwise(0)).alias("null_count"),
        F.count(value).alias("distinct_count"),
        F.sum(when(is_integer(value), count).otherwise(0)).alias("integer_count"),
        F.max(length(value)).alias("max_length"),
        most_frequent["value"].alias("top_value"),
    )


def evaluate_candidate_keys(log: DataFrame, max_columns: int = 3) -> DataFrame:
    """Evaluate each set of up to ``max_columns`` source columns as a key for load and insert rows.

    All sets are counted in one pass. The final step holds only one row per set, although the
    number of sets grows quickly with the number of columns.
    """
    columns = sorted(source_columns(log))
    column_sets = [
        s for size in range(1, max_columns + 1) for s in combinations(columns, size)
    ]
    distinct_rows = log.filter(col(OP).isin(LOAD, INSERT)).select(*columns).distinct()

    is_member = {name: grouping(name) == 0 for name in columns}
    null_checks = (in_set & isnull(name) for name, in_set in is_member.items())
    per_value = distinct_rows.groupingSets(column_sets, *columns).agg(
        concat_ws(",", *(when(is_member[name], name) for name in columns)).alias(
            "column_set"
        ),
        F.count("*").alias("_cdc_rows"),
        array_contains(array(*null_checks), True).alias("_cdc_has_null"),
    )
    all_sets = listed(
        log.sparkSession, "column_set", [",".join(names) for names in column_sets]
    )
    row_count = zeroifnull(F.sum("_cdc_rows"))
    distinct_count = F.count("_cdc_rows")
    null_rows = F.sum(when(col("_cdc_has_null"), col("_cdc_rows")).otherwise(0))
    per_set = (
        per_value.unionByName(all_sets, allowMissingColumns=True)
        .groupBy("column_set")
        .agg(
            distinct_count.alias("distinct_count"),
            (row_count - distinct_count).alias("surplus_rows"),
            null_rows.alias("null_rows"),
            ((row_count == distinct_count) & (null_rows == 0)).alias("is_key"),
        )
    )
    members = split("column_set", ",")
    valid_keys = collect_list(when(col("is_key"), members)).over(Window.partitionBy())
    contains_smaller_key = exists(
        "found",
        lambda key: (key != members) & (F.size(array_except(key, members)) == 0),
    )
    return (
        per_set.withColumn("found", valid_keys)
        .withColumn("is_minimal", col("is_key") & ~contains_smaller_key)
        .drop("found")
    )


def infer_column_types(logs: Logs, min_match_ratio: float = 0.95) -> DataFrame:
    """Infer the narrowest type that fits at least ``min_match_ratio`` of each source column.

    Only non-null values of live rows are considered, and columns without any are omitted. Types
    are tried in order: integers, decimals by precision, date, timestamp and string. Numeric types
    are chosen by the digits before and after the decimal point, ignoring trailing fractional
    zeros; values with leading zeros are treated as codes. Duplicate log rows count once.
    """
    group_keys = ["table_path", "column_name"]
    format_counts = _count_value_formats(
        union_logs(logs, _unpivot_to_cells).dropna(subset="value")
    )
    per_column = format_counts.groupBy(*group_keys).agg(
        collect_list(struct("kind", "digits", "scale", "count")).alias("forms"),
        F.sum("count").alias("filled_rows"),
    )

    def build_candidate(
        name: Column | str, predicate: Callable[[Column], Column]
    ) -> Column:
        counts = F.filter("forms", predicate)["count"]
        match_count = aggregate(
            counts, lit(0).cast("long"), lambda total, count: total + count
        )
        return struct(lit(name).alias("name"), match_count.alias("rows"))

    def build_numeric_candidate(
        name: Column | str, digits: Column | int, scale: Column | int
    ) -> Column:
        return build_candidate(
            name, lambda fmt: (fmt.digits <= digits) & (fmt.scale <= scale)
        )

    def build_decimal_candidates(precision: Column) -> Column:
        return transform(
            sequence(lit(0), precision),
            lambda s: build_numeric_candidate(
                format_string("decimal(%d,%d)", precision, s), precision - s, s
            ),
        )

    candidates = concat(
        array(
            *(
                build_numeric_candidate(name, digits, 0)
                for name, digits in _INTEGER_DIGITS.items()
            )
        ),
        flatten(
            transform(
                sequence(lit(1), lit(_MAX_DECIMAL_PRECISION)), build_decimal_candidates
            )
        ),
        transform(
            lit(["date", "timestamp_ntz"]),
            lambda t: build_candidate(t, lambda fmt: fmt.kind == t),
        ),
        array(build_candidate("string", lambda _: lit(True))),
    )
    best_type = F.filter(
        candidates, lambda type_: type_.rows >= min_match_ratio * col("filled_rows")
    )[0]
    return per_column.withColumn("best", best_type).select(
        *group_keys,
        col("best.name").alias("suggested_type"),
        "filled_rows",
        (col("filled_rows") - col("best.rows")).alias("misfit_rows"),
    )


def _count_value_formats(cells: DataFrame) -> DataFrame:
    """Count each column's values by temporal type (``kind``), or by ``digits`` and ``scale``."""
    # Skip the cost of pattern matching for values that do not start like a number.
    cells = cells.withColumn(
        "value", when(trim("value").between("-", ":"), trim("value"))
    )
    value = col("value")
    integer_digits, scale = (
        when(
            value.rlike(_PLAIN_NUMBER),
            length(regexp_extract(value, _PLAIN_NUMBER, group)),
        )
        for group in (1, 2)
    )
    kind = when(to_date(value).isNotNull(), "date")
    kind = kind.when(to_timestamp(value).isNotNull(), "timestamp_ntz")
    format_columns = (
        kind.alias("kind"),
        integer_digits.alias("digits"),
        scale.alias("scale"),
    )
    return cells.groupBy("table_path", "column_name", *format_columns).count()


def cast_columns(df: DataFrame, conversions: Conversions) -> DataFrame:
    """Trim string columns and apply the given conversions.

    ``rejected`` maps the name of each column that failed to convert to its original string,
    sorted by column name.
    """
    converted = {name: convert(trim(name)) for name, convert in conversions.items()}
    failed_values = create_map(
        *(
            arg
            for name in sorted(converted)
            for arg in (lit(name), when(converted[name].isNull(), col(name)))
        )
    )
    rejected = map_filter(failed_values, lambda _, text: text.isNotNull())
    return df.withColumns(converted | {"rejected": rejected})


def _unpivot_to_cells(log: DataFrame) -> DataFrame:
    """Unpivot distinct live rows, adding a zero-count row per column so empty logs are reported."""
    columns = source_columns(log)
    live_rows = deduplicate_rows(log.filter(is_live()), columns)
    cells = live_rows.unpivot([], columns, "column_name", "value")
    placeholders = listed(log.sparkSession, "column_name", columns).withColumn(
        "count", lit(0)
    )
    return cells.withColumn("count", lit(1)).unionByName(
        placeholders, allowMissingColumns=True
    )
