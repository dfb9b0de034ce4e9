"""Repair log rows whose columns a legacy ingest mapped by position instead of by name.

Such an ingest applies the same column permutation to every row of a file. Each column's value
patterns are learned from the log itself, and each file is then assigned the permutation that makes
its values most likely. This assumes that most rows in the log are correct.
"""

from collections.abc import Sequence
from itertools import combinations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_max,
    broadcast,
    col,
    collect_list,
    concat_ws,
    floor,
    get,
    length,
    lit,
    pandas_udf,
    posexplode,
    regexp_replace,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
    zip_with,
)

from varve.functions.events import (
    FILENAME,
    OP,
    sorted_non_empty_strings,
    source_columns,
)
from varve.operators.skew import lookup_join
from varve.sources.scratch import materialize

# Prior log-odds that a column is in the correct position. Set high enough that a single outlier
# in a tiny file does not trigger a repair.
NO_SHIFT_LOG_ODDS = 6.0

# Smoothing weight: patterns seen fewer times than this are scored mostly by their coarse pattern.
_COARSE_PATTERN_WEIGHT = 5.0


def repair_shifted_columns(log: DataFrame) -> DataFrame:
    """Return the full log with shifted columns restored and listed in ``repaired_columns``."""
    columns = [*source_columns(log), OP]
    shifted_files = materialize(detect_shifted_files(log, columns)).withColumnRenamed(
        "stored_in", "_cdc_stored_in"
    )
    joined = lookup_join(log, shifted_files, [FILENAME], "left")
    values = array(*columns)
    slots = {name: get("_cdc_stored_in", index) for index, name in enumerate(columns)}
    is_shifted = {name: slots[name] != index for index, name in enumerate(columns)}
    repaired = {
        n: when(is_shifted[n], get(values, slots[n])).otherwise(col(n)) for n in columns
    }
    repaired["repaired_columns"] = sorted_non_empty_strings(
        [when(is_shifted[name], name) for name in columns]
    )
    return joined.withColumns(repaired).select(*log.columns, "repaired_columns")


def detect_shifted_files(log: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Find files with shifted columns. ``stored_in[n]`` is the index holding column n's values."""
    scores = (
        _compute_log_likelihoods(log, columns)
        .groupBy(FILENAME)
        .agg(
            sort_array(collect_list(struct("slot", "scores")))["scores"].alias("matrix")
        )
    )
    has_better_match = transform("matrix", lambda row, slot: array_max(row) > row[slot])
    candidates = scores.where(array_contains(has_better_match, True))
    assignments = candidates.select(
        FILENAME, _find_column_assignment(col("matrix")).alias("stored_in")
    )
    return assignments.where(col("stored_in") != lit(list(range(len(columns)))))


def value_pattern(text: Column) -> Column:
    """Map a value to its pattern: ``WO123`` to ``WO9``, ``12.50`` to ``9.9``, ``HOLD`` to ``@``."""
    pattern = regexp_replace(text, "[0-9]+", "9")
    pattern = regexp_replace(pattern, r"[\p{L}\p{M}&&[^A-Z]]+", "a")
    return regexp_replace(pattern, "[A-Z]{3,}", "@")


def coarse_pattern(pattern: Column) -> Column:
    """Reduce a pattern to its character classes and length bucket, so rare patterns are grouped."""
    class_flags = (
        pattern.rlike(char_class).cast("int")
        for char_class in ("9", "a", "[A-Z@]", r"\s")
    )
    return concat_ws("", *class_flags, floor(F.log(4.0, length(pattern) + 1)))


def _compute_log_likelihoods(log: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Score the values at each stored position (``slot``) of each file against every column."""
    indices = range(len(columns))
    slot, count = col("slot"), col("count")
    cells = log.select(FILENAME, posexplode(array(*columns)).alias("slot", "value"))
    patterns = cells.withColumn("shape", value_pattern(col("value")))
    pattern_keys = xxhash64("shape").alias("shape"), coarse_pattern(col("shape")).alias(
        "outline"
    )
    counts = materialize(patterns.groupBy(FILENAME, slot, *pattern_keys).count())

    column_counts = [
        F.sum(when(slot == index, count).otherwise(0)) for index in indices
    ]
    smoothed_probs = (
        (n + 0.5) / (F.sum(count) + 0.5 * len(columns)) for n in column_counts
    )
    coarse_probs = counts.groupBy("outline").agg(
        array(*smoothed_probs).alias("outline_shares")
    )
    pattern_counts = counts.groupBy("shape", "outline").agg(
        array(*column_counts).alias("in_column"), F.sum(count).alias("total")
    )
    log_probs = zip_with(
        "in_column",
        "outline_shares",
        lambda n, prior: F.log(
            (n + _COARSE_PATTERN_WEIGHT * prior)
            / (col("total") + _COARSE_PATTERN_WEIGHT)
        ),
    )
    # Safe to broadcast: four character classes and sixteen length buckets give at most 256 coarse
    # patterns, plus one for null.
    model = pattern_counts.join(broadcast(coarse_probs), "outline")
    model = model.select("shape", log_probs.alias("log_shares"))

    scores = (
        F.sum(count * get("log_shares", index))
        + (slot == index).cast("int") * NO_SHIFT_LOG_ODDS
        for index in indices
    )
    return (
        lookup_join(counts, model, ["shape"], "inner")
        .groupBy(FILENAME, "slot")
        .agg(array(*scores).alias("scores"))
    )


def _find_column_assignment(matrix: Column) -> Column:
    """Assign slots to columns greedily, then apply pairwise swaps while the score improves."""

    def solve_assignment(rows: np.ndarray) -> list[int]:
        scores = np.stack(rows)
        slot_by_column = {}
        for flat_index in np.argsort(-scores, axis=None, kind="stable"):
            slot, column = divmod(int(flat_index), len(scores))
            if column not in slot_by_column and slot not in slot_by_column.values():
                slot_by_column[column] = slot

        def swap_gain(pair: tuple[int, int]) -> float:
            slots = [slot_by_column[column] for column in pair]
            return scores[slots[::-1], pair].sum() - scores[slots, pair].sum()

        while (
            swap_gain(best_pair := max(combinations(slot_by_column, 2), key=swap_gain))
            > 1e-9
        ):
            left, right = best_pair
            slot_by_column[left], slot_by_column[right] = (
                slot_by_column[right],
                slot_by_column[left],
            )
        return [slot_by_column[column] for column in range(len(scores))]

    @pandas_udf("array<int>")
    def solve_assignment_udf(matrices: pd.Series) -> pd.Series:
        return matrices.map(solve_assignment)

    return solve_assignment_udf(matrix)
