"""Tests that a blocklist of any size blocks exactly the listed values."""

import pytest
from pyspark.sql.functions import col, xxhash64

from tests.builders import get_physical_plan, collect_row_counts
from varve.operators.frames import listed
from varve.sources.bar_list import BLOCKED_COLUMN, Blocklist

EXPECTED_RESULTS = {
    ("0", True): 2,
    ("19999", True): 1,
    ("20000", False): 2,
    (None, False): 1,
}


@pytest.fixture
def barred(spark, folder) -> Blocklist:
    """Return a blocklist of the numbers below 20,000."""
    blocklist = Blocklist(folder)
    blocklist.add(spark.range(20_000).select(col("id").cast("string").alias("k")))
    return blocklist


@pytest.fixture
def rows(spark):
    """Return a DataFrame of blocked and allowed values, including duplicates and a null."""
    return listed(
        spark,
        "k",
        [key for (key, _), count in EXPECTED_RESULTS.items() for _ in range(count)],
    )


def test_large_blocklist_is_broadcast_as_64_bit_hashes(barred, rows):
    flagged_df = barred.mark(rows)
    assert "HashedRelationBroadcastMode(List(input[0, bigint" in get_physical_plan(
        flagged_df
    )
    assert collect_row_counts(flagged_df, "k", BLOCKED_COLUMN) == EXPECTED_RESULTS


@pytest.mark.parametrize(
    ("name", "value"),
    [
        ("varve.sources.bar_list._short_hash", lambda: xxhash64("_cdc_digest") % 2),
        ("varve.operators.skew.MAX_BROADCAST_BYTES", 0),
    ],
    ids=["all hashes clash", "too long to broadcast"],
)
def test_blocks_only_listed_values(barred, rows, monkeypatch, name, value):
    monkeypatch.setattr(name, value)
    assert collect_row_counts(barred.matching(rows)) == {("0",): 2, ("19999",): 1}
    assert collect_row_counts(barred.admit(rows)) == {("20000",): 2, (None,): 1}
