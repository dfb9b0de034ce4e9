"""Compare and reconcile two states of a table by key."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    conv,
    count,
    ifnull,
    isnotnull,
    isnull,
    length,
    lit,
    md5,
    struct,
    substring,
    when,
)

from varve.functions.events import (
    CHANGE_ORDER,
    EVENT_ID,
    LAST_MODIFIED,
    LOAD,
    OP,
    SEQUENCE,
    SNAPSHOT,
    SNAPSHOT_DATE,
    differing_columns,
    event_date,
    has_op,
    is_live,
    source_columns,
)
from varve.operators.frames import collect_distinct_values, add_missing_columns
from varve.operators.newest import is_newer, align_latest_events
from varve.operators.skew import lookup_join
from varve.operators.snapshots import (
    build_daily_snapshots,
    get_latest_events_by_date,
    get_latest_reload_time,
)

KEPT = "kept"
UPDATED = "updated"
DELETED = "deleted"
INSERTED = "inserted"
IGNORED = "ignored"

# The maximum number of hex digits that always fit in a signed 64-bit integer.
_DIGEST_DIGITS = 15


def diff_snapshots(old: DataFrame, new: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the keys that were added, removed or changed between two snapshots."""
    columns = _get_value_columns(keys, old, new)
    aligned = align_latest_events(keys, [*columns, SEQUENCE], old=old, new=new)
    changed_columns = when(
        _both_not_null("old", "new"), differing_columns("old", "new", columns)
    )
    change_kind = (
        when(isnull("old"), "added")
        .when(isnull("new"), "removed")
        .when(_columns_differ("old", "new", columns), "changed")
    )
    return aligned.select(
        *keys,
        change_kind.alias("change_kind"),
        changed_columns.otherwise(array()).alias("changed_columns"),
        col(f"old.{SEQUENCE}").alias("old_seq"),
        col(f"new.{SEQUENCE}").alias("new_seq"),
    ).dropna(subset="change_kind")


def compute_bucket_checksums(
    df: DataFrame, keys: Sequence[str], buckets: int = 256
) -> DataFrame:
    """Compute a row count and a checksum of the source columns for each hash bucket of keys.

    Only MD5 and sums are used, so the source database can compute the same values. Comparing them
    shows which buckets differ without transferring any rows. For hashing, columns are sorted by
    name and each value is serialized as ``<length>:<text>``, or ``-`` if null.
    """

    def hash_columns(columns: Sequence[str]) -> Column:
        values = (
            concat(length(name).cast("string"), lit(":"), name) for name in columns
        )
        serialized = concat(*(ifnull(value, lit("-")) for value in values))
        return conv(substring(md5(serialized), 1, _DIGEST_DIGITS), 16, 10).cast("long")

    hash_sum = F.sum(hash_columns(sorted(source_columns(df))).cast("decimal(28,0)"))
    return df.groupBy((hash_columns(sorted(keys)) % buckets).alias("bucket")).agg(
        count("*").alias("row_count"),
        (hash_sum % 16**_DIGEST_DIGITS).cast("long").alias("checksum"),
    )


def classify_merge_actions(
    target: DataFrame, changes: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Determine each key's ``merge_action`` when merging changes into a current-state table.

    A change applies only if it is strictly newer than the target row, so the merge is idempotent.
    Kept and deleted rows carry the target's values; all others carry the change's values.
    """
    columns = [*_get_value_columns(keys, target, changes), *EVENT_ID]
    aligned = align_latest_events(keys, [*columns, OP], target=target, change=changes)
    change_is_live = is_live(f"change.{OP}")
    action = (
        when(isnull("target"), when(change_is_live, INSERTED).otherwise(IGNORED))
        .when(
            is_newer("change", "target"),
            when(change_is_live, UPDATED).otherwise(DELETED),
        )
        .otherwise(KEPT)
    )
    output_row = when(action.isin(KEPT, DELETED), col("target")).otherwise(
        col("change")
    )
    return aligned.withColumns({"_cdc_row": output_row, "merge_action": action}).select(
        *keys, *(f"_cdc_row.{name}" for name in columns), "merge_action"
    )


def detect_snapshot_drift(
    log: DataFrame, snapshots: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Find mismatches between each stored snapshot and one rebuilt from the log as of that date.

    A key's ``finding`` is the first of these to apply: missing, ghost, stale, altered, repeated.
    """
    dates = collect_distinct_values(snapshots, SNAPSHOT_DATE)
    columns = _get_value_columns(keys, log, snapshots)
    aligned = align_latest_events(
        [SNAPSHOT_DATE, *keys],
        [*columns, *EVENT_ID],
        expected=build_daily_snapshots(log, keys, dates),
        stored=snapshots.filter(has_op(SNAPSHOT)),
    )
    finding = (
        when(isnull("stored"), "missing")
        .when(isnull("expected"), "ghost")
        .when(_columns_differ("stored", "expected", EVENT_ID), "stale")
        .when(_columns_differ("stored", "expected", columns), "altered")
        .when(col("stored_rows") > 1, "repeated")
    )
    return aligned.select(
        SNAPSHOT_DATE,
        *keys,
        finding.alias("finding"),
        "stored_rows",
        col(f"stored.{SEQUENCE}").alias("stored_seq"),
        col(f"expected.{SEQUENCE}").alias("expected_seq"),
    ).dropna(subset="finding")


def corrections(
    log: DataFrame, late_events: DataFrame, keys: Sequence[str], dates: Sequence[date]
) -> DataFrame:
    """Compute how late events not yet in the log change each key's state on the given dates.

    Only the keys affected by the late events are looked up in the log.
    """
    log = add_missing_columns(log, keys)
    late_events = add_missing_columns(late_events, keys)
    affected_keys = late_events.select(*keys).distinct()
    existing_events = lookup_join(log, affected_keys, keys, "left_semi")
    aligned = align_latest_events(
        [SNAPSHOT_DATE, *keys],
        [*CHANGE_ORDER, OP],
        old=get_latest_events_by_date(existing_events, keys, dates),
        new=get_latest_events_by_date(late_events, keys, dates),
    )
    return _classify_corrections(aligned, keys)


def find_missed_corrections(
    log: DataFrame,
    late_events: DataFrame,
    snapshots: DataFrame,
    keys: Sequence[str],
    dates: Sequence[date],
) -> DataFrame:
    """Like :func:`corrections`, for events already in the log that snapshots may have missed."""
    affected_keys = add_missing_columns(late_events, keys).select(*keys).distinct()
    events, stored = (
        lookup_join(add_missing_columns(df, keys), affected_keys, keys, "left_semi")
        for df in (log, snapshots.filter(has_op(SNAPSHOT)))
    )
    expected = get_latest_events_by_date(events, keys, dates)
    aligned = align_latest_events(
        [SNAPSHOT_DATE, *keys], [*CHANGE_ORDER, OP], old=stored, new=expected
    )
    return _classify_corrections(aligned, keys)


def _classify_corrections(aligned: DataFrame, keys: Sequence[str]) -> DataFrame:
    old_is_live = is_live(f"old.{OP}")
    new_is_live = is_live(f"new.{OP}")
    correction = (
        when(~old_is_live, "added").when(~new_is_live, "removed").otherwise("replaced")
    )
    return aligned.filter(is_newer("new", "old") & (old_is_live | new_is_live)).select(
        SNAPSHOT_DATE,
        *keys,
        correction.alias("correction"),
        when(old_is_live, col(f"old.{SEQUENCE}")).alias("old_seq"),
        when(new_is_live, col(f"new.{SEQUENCE}")).alias("new_seq"),
    )


def changes_lost_before_reload(log: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Find lost changes by comparing the latest full load with the log's state just before it."""
    columns = source_columns(log, but=keys)
    reload_time = lit(get_latest_reload_time(log)).cast("string")
    reload_date = substring(reload_time, 1, 10).cast("date")
    modified_at = col(LAST_MODIFIED)
    aligned = align_latest_events(
        keys,
        [*columns, OP],
        loaded=log.filter(
            (event_date() == reload_date) & (modified_at == reload_time) & has_op(LOAD)
        ),
        prior=log.filter((event_date() <= reload_date) & (modified_at < reload_time)),
    )
    prior_is_live = is_live(f"prior.{OP}")
    lost_change = (
        when(isnull("loaded"), when(prior_is_live, "delete"))
        .when(~prior_is_live, "insert")
        .when(_columns_differ("loaded", "prior", columns), "update")
    )
    classified = aligned.withColumns(
        {"_cdc_row": coalesce("loaded", "prior"), "lost_change": lost_change}
    )
    return classified.dropna(subset="lost_change").select(
        *keys, *(f"_cdc_row.{name}" for name in columns), "lost_change"
    )


def _get_value_columns(keys: Sequence[str], *dfs: DataFrame) -> list[str]:
    return list(
        dict.fromkeys(name for df in dfs for name in source_columns(df, but=keys))
    )


def _columns_differ(left: str, right: str, columns: Sequence[str]) -> Column:
    """Check whether two structs differ in any given column. Struct comparison is null-safe."""
    left_struct, right_struct = (
        struct(*(f"{side}.{name}" for name in columns)) for side in (left, right)
    )
    return left_struct != right_struct


def _both_not_null(left: str, right: str) -> Column:
    return isnotnull(left) & isnotnull(right)
